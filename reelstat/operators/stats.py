"""Rating aggregates.

Every aggregate here is decomposable (count, sum, min, max), so Spark computes
a partial aggregate in each map task before the shuffle. That map-side combine
is what absorbs the popular-item skew: a movie holding a third of all ratings
still leaves each map task as a single partial row. Where hardly any rows share a
key, rows are shuffled first instead (`dealt_by`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dealt_by(rows: DataFrame, *keys: str) -> DataFrame:
    """`rows`, those of equal `keys` in one task, for grouping by keys that most rows have alone.

    Grouping in the tasks that read the files would merge few of such rows, but hold a
    whole split of them in memory. Keys that very many rows share are better left to it.
    """
    return rows.repartition(*keys)


def rating_totals(ratings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: `n` = non-NULL ratings and `total` = their sum (NULL when n = 0).

    Totals are exact integers, so means merged from them equal means taken
    over the raw rows.
    """
    return ratings.groupBy(*keys).agg(
        F.count("rating").alias("n"),
        F.sum("rating").alias("total"),
    )


def merge_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate `(n, total)` partials to coarser keys."""
    return totals.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
    )


def mean_of(totals: DataFrame) -> DataFrame:
    """Add `score` = total / n, NULL when there is no rating."""
    return totals.withColumn("score", F.col("total") / F.col("n"))


def item_stats(ratings: DataFrame) -> DataFrame:
    """Per item_id: mean and count of its non-NULL ratings, unrounded."""
    return ratings.groupBy("item_id").agg(
        F.avg("rating").alias("avg_rating"),
        F.count("rating").alias("count_rating"),
    )


def item_scores(ratings: DataFrame, keys: Sequence[str] = ("item_id",)) -> DataFrame:
    """Per key: `score` = mean and `n` = count of non-NULL ratings."""
    return ratings.groupBy(*keys).agg(
        F.avg("rating").alias("score"),
        F.count("rating").alias("n"),
    )


def with_min_support(scores: DataFrame, min_reviews: int, count_col: str = "n") -> DataFrame:
    """HAVING filter: keep keys with at least `min_reviews` ratings (inclusive)."""
    return scores.where(F.col(count_col) >= F.lit(min_reviews))


def qualified_items(ratings: DataFrame, min_reviews: int = 50) -> DataFrame:
    """Item ids with at least `min_reviews` non-NULL ratings, with their unrounded mean."""
    return with_min_support(item_scores(ratings), min_reviews).select(
        "item_id", F.col("score").alias("avg_rating")
    )


def rating_histogram(ratings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: counts of the scores 1..5 as columns r1..r5 (other values ignored)."""
    valid = ratings.where(F.col("rating").between(1, 5))
    return valid.groupBy(*keys).agg(
        *[
            F.count(F.when(F.col("rating") == s, F.lit(1))).alias(f"r{s}")
            for s in range(1, 6)
        ]
    )


# (time, rating) packed into one exact decimal: time * 10^10 + (rating + 2^31).
# The rating part lies in [0, 2^32) < 10^10, so the packed order is the order
# of the pair, and a max over it stays a hash aggregate (a max over a struct
# of the two would fall back to a sort-based aggregate).
_PACK_SHIFT = 10**10
_RATING_OFFSET = 2**31
_PACKED = "decimal(38,0)"


def latest_ratings(ratings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: the rating of the latest event and its time (Unix seconds).

    Only rows with both a rating and a timestamp take part; on a tied latest
    time the highest rating is taken.
    """
    packed = F.col("timestamp").cast(_PACKED) * F.lit(_PACK_SHIFT).cast(_PACKED) + (
        F.col("rating").cast(_PACKED) + F.lit(_RATING_OFFSET).cast(_PACKED)
    )
    complete = ratings.where(F.col("rating").isNotNull() & F.col("timestamp").isNotNull())
    latest = dealt_by(complete, *keys).groupBy(*keys).agg(F.max(packed).alias("_packed"))
    low = F.pmod(F.col("_packed"), F.lit(_PACK_SHIFT).cast(_PACKED))
    return latest.select(
        *keys,
        (low - F.lit(_RATING_OFFSET)).cast("int").alias("rating"),
        ((F.col("_packed") - low) / F.lit(_PACK_SHIFT)).cast("long").alias("timestamp"),
    )
