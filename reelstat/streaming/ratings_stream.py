"""Structured Streaming jobs over the ratings stream.

All jobs read the ratings as a stream of Parquet files (any file source works
the same way) and keep their progress in a checkpoint folder, so a stop and a
restart from the checkpoint neither loses nor double-counts rows:

* `start_landing` appends every row to a Parquet table through the file sink,
  whose commit log makes each micro-batch's files visible exactly once.
* `start_item_stats` keeps per-movie sums and counts in Spark's state store and
  emits only the movies a micro-batch changed (update mode). Each batch's
  changes go to their own folder `batch_id=N` of an append-only log; the
  current table is the latest entry per movie (`read_item_stats`), and
  `compact_item_stats` folds the log into a snapshot so that readers skip the
  batches it covers. The cost of a batch follows the batch, not the catalogue.
* `start_top_rated_by_genre` and `start_monthly_activity` publish their
  complete current result after each micro-batch: the winners of 19 genres, and at
  most 1,200 months. The winners follow from the movies that a batch changed and
  from each genre's best movies before it. Each
  result has its own folder `batch_id=N`, and `read_published` reads the newest
  complete one, so readers never meet a table that is being replaced. Older
  folders are left to the retention policy of the table's owner.

A batch that is replayed after a stop rewrites the same folder with the same
rows, so publishing is idempotent.

No watermark is set: rows may arrive long after newer ones and none may be
dropped for lateness, so every key keeps its state. The state is one row per
movie (or per calendar month: at most 1,200 between 2000 and 2099), which
grows with the catalogue, not with the rating log. For large catalogues set
`spark.sql.streaming.stateStore.providerClass` to the RocksDB provider so the
state lives off-heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstat.functions.columns import (
    epoch_to_timestamp,
    in_valid_time_range,
    round_half_up,
    utc_month,
)
from reelstat.operators.genres import movie_genres
from reelstat.operators.ranking import top_per_group
from reelstat.operators.stats import with_min_support
from reelstat.plans.top_rated import DEFAULT_MIN_REVIEWS, DEFAULT_PRECISION
from reelstat.session import checkpoint_root
from reelstat.sources import files
from reelstat.sources.schemas import RATINGS_SCHEMA


def ratings_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The ratings as a stream of Parquet files (timestamp in Unix seconds).

    A batch takes all files that have arrived, or `max_files_per_trigger` of them.
    """
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _writer(df: DataFrame, checkpoint_dir: str, available_now: bool):
    writer = df.writeStream.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer


def _publish(result: DataFrame, target_dir: str, batch_id: int) -> None:
    """Write a batch's result to a folder of its own; readers see it once it is complete."""
    result.write.mode("overwrite").parquet(f"{target_dir.rstrip('/')}/batch_id={batch_id}")


# Landing.


def start_landing(
    stream: DataFrame, target_dir: str, checkpoint_dir: str, available_now: bool = False
) -> StreamingQuery:
    """Append every streamed rating, timestamp converted, to a Parquet table."""
    converted = stream.select(
        "user_id", "item_id", "rating", epoch_to_timestamp("timestamp").alias("timestamp")
    )
    return (
        _writer(converted, checkpoint_dir, available_now)
        .format("parquet")
        .outputMode("append")
        .start(target_dir)
    )


# Per-movie statistics.


def item_totals_stream(stream: DataFrame) -> DataFrame:
    """Running per-movie count and sum of non-NULL ratings."""
    return stream.groupBy("item_id").agg(
        F.count("rating").alias("n"), F.sum("rating").alias("total")
    )


def item_stats_from_totals(totals: DataFrame) -> DataFrame:
    return totals.select(
        "item_id",
        (F.col("total") / F.col("n")).alias("avg_rating"),
        F.col("n").alias("count_rating"),
    )


def start_item_stats(
    stream: DataFrame, target_dir: str, checkpoint_dir: str, available_now: bool = False
) -> StreamingQuery:
    """Log the per-movie mean and count of every movie a batch changed.

    The current table is read with `read_item_stats(spark, target_dir)`.
    """
    stats = item_stats_from_totals(item_totals_stream(stream))
    return (
        _writer(stats, checkpoint_dir, available_now)
        .outputMode("update")
        .foreachBatch(lambda batch, batch_id: _publish(batch, target_dir, batch_id))
        .start()
    )


_SNAPSHOTS = "_snapshot"


def _batch_ids(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Ids of the committed `<prefix>N` folders directly inside `folder`."""
    if not files.is_dir(spark, folder):
        return []
    return sorted(
        int(e.name[len(prefix):])
        for e in files.list_dir(spark, folder)
        if not e.is_file
        and e.name.startswith(prefix)
        and e.name[len(prefix):].isdigit()
        and files.is_file(spark, f"{e.path}/_SUCCESS")
    )


def _latest_per_movie(log: DataFrame) -> DataFrame:
    latest = log.groupBy("item_id").agg(
        F.max_by(F.struct("avg_rating", "count_rating"), "batch_id").alias("current")
    )
    return latest.select(
        "item_id",
        F.col("current.avg_rating").alias("avg_rating"),
        F.col("current.count_rating").alias("count_rating"),
    )


def _current_log(spark: SparkSession, target_dir: str) -> tuple[DataFrame | None, int]:
    """The newest snapshot (tagged with its batch id) and the batches after it."""
    root = target_dir.rstrip("/")
    snapshots = _batch_ids(spark, f"{root}/{_SNAPSHOTS}", "upto=")
    upto = snapshots[-1] if snapshots else -1
    parts = []
    if snapshots:
        parts.append(
            spark.read.parquet(f"{root}/{_SNAPSHOTS}/upto={upto}").withColumn(
                "batch_id", F.lit(upto)
            )
        )
    if any(b > upto for b in _batch_ids(spark, root, "batch_id=")):
        deltas = spark.read.parquet(root).where(F.col("batch_id") > F.lit(upto))
        parts.append(deltas.select("item_id", "avg_rating", "count_rating", "batch_id"))
    if not parts:
        return None, upto
    log = parts[0]
    for p in parts[1:]:
        log = log.unionByName(p)
    return log, upto


def read_item_stats(spark: SparkSession, target_dir: str) -> DataFrame:
    """The current per-movie statistics: each movie's entry from its latest batch.

    Reads the newest snapshot written by `compact_item_stats` and the batches
    logged after it.
    """
    log, _ = _current_log(spark, target_dir)
    if log is None:
        raise FileNotFoundError(f"no committed batch of per-movie statistics in {target_dir}")
    return _latest_per_movie(log)


def compact_item_stats(spark: SparkSession, target_dir: str) -> int | None:
    """Fold the change log up to its newest committed batch into a snapshot.

    The snapshot goes to `<target_dir>/_snapshot/upto=<N>`; readers then skip
    the batches up to N. Returns N, or None when there is nothing new to fold.
    Older batch folders are left for the retention policy of the table's owner.
    """
    root = target_dir.rstrip("/")
    batches = _batch_ids(spark, root, "batch_id=")
    log, upto = _current_log(spark, root)
    if log is None or not batches or batches[-1] <= upto:
        return None
    newest = batches[-1]
    _latest_per_movie(log.where(F.col("batch_id") <= F.lit(newest))).write.mode(
        "errorifexists"
    ).parquet(f"{root}/{_SNAPSHOTS}/upto={newest}")
    return newest


# Best-rated movies per genre.

_STATS, _CONTENDERS = "_item_stats", "_contenders"


def _with_genres(stats: DataFrame, members: DataFrame, min_reviews: int) -> DataFrame:
    """(genre, item_id, title, score) for movies with enough ratings."""
    enough = with_min_support(stats, min_reviews, "count_rating")
    return enough.join(members, F.col("item_id") == F.col("id")).select(
        "genre", "item_id", "title", F.col("avg_rating").alias("score"))


def _leading(scored: DataFrame, contenders: int) -> DataFrame:
    """Each genre's `contenders` best scores, and the `floor` that no movie left out exceeds.

    A genre's floor is that of `scored`, or the lowest score kept if any are left out now.
    """
    ranks = scored.withColumn("place", F.dense_rank().over(Window.partitionBy("genre").orderBy(F.desc("score"))))
    kept = ranks.where(F.col("place") <= contenders + 1)
    genre = Window.partitionBy("genre")
    cut = F.max(F.when(F.col("place") == contenders + 1, F.col("score"))).over(genre)
    return kept.withColumn("floor", F.greatest(F.max("floor").over(genre), cut)).where(F.col("place") <= contenders).drop("place")


def update_contenders(before: DataFrame, changed: DataFrame, scored: DataFrame, contenders: int) -> DataFrame:
    """The contenders after a batch: `changed` movies (item_id) have the scores in `scored`, the others those of `before`.

    A genre whose best contender is not above its floor may have a better movie
    elsewhere. Where no contender is left, a row with the floor alone tells so to `settled`.
    """
    floors = before.groupBy("genre").agg(F.max("floor").alias("floor"))
    unchanged = before.where("item_id is not null").join(changed.select("item_id"), "item_id", "left_anti").drop("floor")
    now = unchanged.unionByName(scored).join(floors, "genre", "left").where("floor is null or score >= floor")
    return _leading(now.unionByName(floors, allowMissingColumns=True), contenders)


def settled(contenders: DataFrame) -> bool:
    """Whether every genre's best contender is above all movies that are left out."""
    best = contenders.groupBy("genre").agg(F.max("score").alias("best"), F.max("floor").alias("floor"))
    return best.where("floor is not null and (best is null or best <= floor)").isEmpty()


def start_top_rated_by_genre(
    stream: DataFrame,
    movies: DataFrame,
    target_dir: str,
    checkpoint_dir: str,
    min_reviews: int = DEFAULT_MIN_REVIEWS,
    precision: int = DEFAULT_PRECISION,
    available_now: bool = False,
    contenders: int = 100,
) -> StreamingQuery:
    """Publish the per-genre winners to `target_dir` after each batch.

    A batch handles the movies that it changed and each genre's contenders: the movies
    with its `contenders` best scores. Only when these have all fallen to the score
    of the best movie left out are they chosen anew from the logged statistics of
    all movies, which are folded into a snapshot at that point.

    The catalogue is static, so its movie-genre rows are computed once and
    checkpointed rather than unpivoted again in every batch.
    """
    spark = movies.sparkSession
    checkpoint_root(spark)
    members = movie_genres(movies, ids=("id", "title")).checkpoint(eager=True)
    stats_dir, contenders_dir = (f"{target_dir.rstrip('/')}/{name}" for name in (_STATS, _CONTENDERS))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _publish(batch, stats_dir, batch_id)
        changed = spark.read.parquet(f"{stats_dir}/batch_id={batch_id}")
        current = f"{contenders_dir}/batch_id={batch_id}"
        # A batch that is repeated after a stop starts from what stood before it.
        earlier = [b for b in _batch_ids(spark, contenders_dir, "batch_id=") if b < batch_id]
        if earlier:
            before = spark.read.parquet(f"{contenders_dir}/batch_id={earlier[-1]}")
            _publish(update_contenders(before, changed, _with_genres(changed, members, min_reviews), contenders), contenders_dir, batch_id)
        if not earlier or not settled(spark.read.parquet(current)):
            compact_item_stats(spark, stats_dir)
            scored = _with_genres(read_item_stats(spark, stats_dir), members, min_reviews)
            _publish(_leading(scored.withColumn("floor", F.lit(None).cast("double")), contenders), contenders_dir, batch_id)
        top = top_per_group(spark.read.parquet(current), ["genre"], "score")
        _publish(top.select("title", "genre", round_half_up("score", precision).alias("avg_rating")), target_dir, batch_id)

    return (
        _writer(item_stats_from_totals(item_totals_stream(stream)), checkpoint_dir, available_now)
        .outputMode("update")
        .foreachBatch(publish)
        .start()
    )


# Monthly activity.


def monthly_stream(stream: DataFrame) -> DataFrame:
    """Running count and mean of non-NULL ratings per UTC month of rating time."""
    dated = stream.where(in_valid_time_range("timestamp") & F.col("rating").isNotNull())
    return dated.groupBy(utc_month("timestamp").alias("month")).agg(
        F.count("rating").alias("rating_count"), F.avg("rating").alias("avg_rating")
    )


def start_monthly_activity(
    stream: DataFrame, target_dir: str, checkpoint_dir: str, available_now: bool = False
) -> StreamingQuery:
    """Keep the monthly counts current; a late row counts in its own month."""
    return (
        _writer(monthly_stream(stream), checkpoint_dir, available_now)
        .outputMode("complete")
        .foreachBatch(lambda batch, batch_id: _publish(batch, target_dir, batch_id))
        .start()
    )


def read_published(spark: SparkSession, target_dir: str) -> DataFrame:
    """The result of the newest batch that was written completely."""
    batches = _batch_ids(spark, target_dir, "batch_id=")
    if not batches:
        raise FileNotFoundError(f"no complete result in {target_dir}")
    return spark.read.parquet(f"{target_dir.rstrip('/')}/batch_id={batches[-1]}")
