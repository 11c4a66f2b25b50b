"""Ranking with ties: top-k distinct scores per group and full dense ranks.

Ranks are dense and descending: equal scores share a rank and the next lower
score gets the next integer. NULL scores sort last.

Neither operator sorts whole groups in one task. For top-k, Spark pushes a
partial `WindowGroupLimit` below the shuffle, so at most the top k scores (and
their ties) per group and map task cross the network. The full dense rank
sorts the distinct `(group, score)` pairs with a range partitioning over all
tasks and turns positions into ranks with per-partition offsets, so no group
has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.session import checkpoint_root

_RANKED = "_ranked_score"


def _null_safe_on(left: DataFrame, right: DataFrame, groups: Sequence[str], score: str):
    cond = left[score].eqNullSafe(right[_RANKED])
    for g in groups:
        cond = cond & left[g].eqNullSafe(right[f"_g_{g}"])
    return cond


def _join_ranks(
    scored: DataFrame,
    ranks: DataFrame,
    groups: Sequence[str],
    score: str,
    rank_col: str,
    broadcast_ranks: bool,
) -> DataFrame:
    right = ranks.select(
        *[F.col(g).alias(f"_g_{g}") for g in groups],
        F.col(score).alias(_RANKED),
        F.col(rank_col),
    )
    if broadcast_ranks:
        right = F.broadcast(right)
    joined = scored.join(right, _null_safe_on(scored, right, groups, score), "inner")
    return joined.drop(_RANKED, *[f"_g_{g}" for g in groups])


def top_k_dense(
    scored: DataFrame,
    groups: Sequence[str],
    score: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows of `scored` whose score is among the k highest distinct scores of its group.

    Ties are all kept, so a group may return more than k rows. `rank_col` holds
    the dense rank. The rank filter against a literal lets Spark plan a
    partial `WindowGroupLimit` in every map task before the shuffle, so only
    each task's top-k rows per group cross the network, and the final window
    sorts those few rows. Spark does so for k up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, 1000 unless the session sets
    more, as `session.create_session` does; beyond it groups are sorted whole.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = F.col(score).desc_nulls_last()
    window = Window.partitionBy(*groups).orderBy(order) if groups else Window.orderBy(order)
    return scored.withColumn(rank_col, F.dense_rank().over(window)).where(
        F.col(rank_col) <= F.lit(k)
    )


def top_per_group(scored: DataFrame, groups: Sequence[str], score: str) -> DataFrame:
    """Every row tied at its group's highest score (top-1 with ties)."""
    return top_k_dense(scored, groups, score, 1, "_rank").drop("_rank")


def dense_rank_desc(
    scored: DataFrame,
    group: str,
    score: str,
    rank_col: str = "rank",
    groups_bound: int | None = None,
) -> DataFrame:
    """Full dense rank of `score` within `group`, descending, for every row.

    `scored` is written to the checkpoint folder, since it is read twice. Its
    distinct `(group, score)` pairs are range-partitioned and sorted over all
    shuffle partitions and written there, too, which fixes each pair's partition
    and position. A pair's rank is then the number of
    its group's pairs in earlier partitions plus its position in its own
    partition. The offset table has one row per (partition, group) and is
    broadcast when `groups_bound` states how many groups there can be.
    """
    checkpoint_root(scored.sparkSession)
    scored = scored.checkpoint(eager=True)
    pairs = scored.select(group, score).distinct()
    ordered = (
        pairs.orderBy(F.col(group).asc_nulls_first(), F.col(score).desc_nulls_last())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id puts the partition index in the upper bits.
    ordered = ordered.withColumn("_part", F.shiftright(F.col("_pos"), 33))
    blocks = ordered.groupBy(group, "_part").agg(
        F.count(F.lit(1)).alias("_size"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.withColumn(
        "_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0))
    ).select(F.col(group).alias("_og"), F.col("_part").alias("_op"), "_first", "_before")
    if groups_bound is not None:
        offsets = F.broadcast(offsets)
    ranked_pairs = ordered.join(
        offsets,
        ordered[group].eqNullSafe(offsets["_og"]) & (ordered["_part"] == offsets["_op"]),
        "inner",
    ).select(
        group,
        score,
        (F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1))
        .cast("int")
        .alias(rank_col),
    )
    # One row per distinct (group, score): as large as the data, so never broadcast.
    return _join_ranks(scored, ranked_pairs, [group], score, rank_col, False)
