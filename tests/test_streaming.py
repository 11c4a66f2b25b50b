"""Streaming jobs: a stop and a restart from the checkpoint lose and repeat nothing."""

from __future__ import annotations

import os
import random
import time

from pyspark.sql import functions as F

from reelstat.plans.aggregates import monthly_rating_activity
from reelstat.operators.stats import item_stats
from reelstat.plans.top_rated import top_rated_by_genre
from reelstat.sources.schemas import MOVIES_SCHEMA, RATINGS_SCHEMA
from reelstat.streaming.ratings_stream import (
    compact_item_stats,
    ratings_stream,
    read_item_stats,
    read_published,
    start_item_stats,
    start_landing,
    start_monthly_activity,
    settled,
    start_top_rated_by_genre,
)
from tests.conftest import assert_same_bag


def _source(spark, data_root, folder, files=5):
    table = spark.read.parquet(f"{data_root}/odd/ratings.parquet")
    (
        table.withColumn("_pos", F.monotonically_increasing_id())
        .repartitionByRange(files, "_pos")
        .drop("_pos")
        .write.mode("overwrite")
        .parquet(folder)
    )
    return table


def _stop_then_resume(start):
    first = start(False)
    deadline = time.time() + 120
    while time.time() < deadline:
        progress = first.lastProgress
        if progress is not None and progress.get("batchId", -1) >= 1:
            break
        time.sleep(0.2)
    first.stop()
    second = start(True)
    second.awaitTermination(300)
    assert not second.isActive
    assert second.exception() is None


def test_item_stats_and_winners_survive_restart(spark, data_root, tmp_path):
    source = str(tmp_path / "source")
    table = _source(spark, data_root, source)
    movies = spark.read.parquet(f"{data_root}/odd/movies.parquet")
    stats_dir, winners_dir = str(tmp_path / "stats"), str(tmp_path / "winners")
    _stop_then_resume(
        lambda now: start_item_stats(ratings_stream(spark, source, 1), stats_dir,
                                     str(tmp_path / "ck1"), now)
    )
    _stop_then_resume(
        lambda now: start_top_rated_by_genre(ratings_stream(spark, source, 1), movies, winners_dir,
                                             str(tmp_path / "ck2"), available_now=now)
    )
    assert_same_bag([tuple(r) for r in read_item_stats(spark, stats_dir).collect()],
                    [tuple(r) for r in item_stats(table).collect()])
    # Later batches log only the movies they changed.
    logged = spark.read.parquet(stats_dir).groupBy("batch_id").count().collect()
    assert len(logged) >= 2
    assert_same_bag([tuple(r) for r in read_published(spark, winners_dir).collect()],
                    [tuple(r) for r in top_rated_by_genre(table, movies).collect()])


def test_monthly_and_landing_survive_restart(spark, data_root, tmp_path):
    source = str(tmp_path / "source")
    table = _source(spark, data_root, source)
    monthly_dir, landed_dir = str(tmp_path / "monthly"), str(tmp_path / "landed")
    _stop_then_resume(
        lambda now: start_monthly_activity(ratings_stream(spark, source, 1), monthly_dir,
                                           str(tmp_path / "ck1"), now)
    )
    _stop_then_resume(
        lambda now: start_landing(ratings_stream(spark, source, 1), landed_dir,
                                  str(tmp_path / "ck2"), now)
    )
    expected_monthly = monthly_rating_activity(table).where("rating_count > 0").select(
        "month", "rating_count", "avg_rating"
    )
    assert_same_bag([tuple(r) for r in read_published(spark, monthly_dir).collect()],
                    [tuple(r) for r in expected_monthly.collect()])
    landed = spark.read.parquet(landed_dir).select(
        "user_id", "item_id", "rating", F.unix_seconds("timestamp").alias("ts")
    )
    assert_same_bag([tuple(r) for r in landed.collect()],
                    [tuple(r) for r in table.collect()])


def test_compacted_item_stats_match_batch(spark, data_root, tmp_path):
    source = str(tmp_path / "source")
    table = _source(spark, data_root, source)
    stats_dir, checkpoint = str(tmp_path / "stats"), str(tmp_path / "ck")
    first = start_item_stats(ratings_stream(spark, source, 2), stats_dir, checkpoint, True)
    first.awaitTermination(300)
    upto = compact_item_stats(spark, stats_dir)
    assert upto is not None
    assert compact_item_stats(spark, stats_dir) is None
    assert_same_bag([tuple(r) for r in read_item_stats(spark, stats_dir).collect()],
                    [tuple(r) for r in item_stats(table).collect()])
    # More files arrive after the snapshot: the reader folds them in.
    extra = table.where("rating = 5")
    extra.write.mode("append").parquet(source)
    again = start_item_stats(ratings_stream(spark, source, 2), stats_dir, checkpoint, True)
    again.awaitTermination(300)
    both = table.unionByName(extra)
    assert_same_bag([tuple(r) for r in read_item_stats(spark, stats_dir).collect()],
                    [tuple(r) for r in item_stats(both).collect()])


def test_readers_keep_the_last_complete_result(spark, data_root, tmp_path):
    source, target = str(tmp_path / "source"), tmp_path / "monthly"
    _source(spark, data_root, source)
    start_monthly_activity(ratings_stream(spark, source), str(target), str(tmp_path / "ck"), True).awaitTermination(300)
    before = [tuple(r) for r in read_published(spark, str(target)).collect()]
    # A publish that stopped half-way: rows are there, the completion marker is not.
    spark.range(3).write.parquet(str(target / "batch_id=7"))
    (target / "batch_id=7" / "_SUCCESS").unlink()
    assert before
    assert_same_bag([tuple(r) for r in read_published(spark, str(target)).collect()], before)


def test_winners_after_each_batch_also_when_means_fall(spark, tmp_path):
    """A few contenders per genre, so that they are often chosen anew."""
    rng, source, target = random.Random(6), str(tmp_path / "source"), str(tmp_path / "winners")
    genres = [c for c in MOVIES_SCHEMA.names if c not in ("id", "title", "release_date", "video_release_date", "imdb_url")]
    rows = [(str(m), f"t{m}", None, None, None, *(int(i in (m % 3, 5)) for i in range(len(genres)))) for m in range(40)]
    movies = spark.createDataFrame(rows, MOVIES_SCHEMA)
    ratings = []
    start = lambda: start_top_rated_by_genre(
        ratings_stream(spark, source), movies, target, str(tmp_path / "ck"), 3, available_now=True, contenders=2)
    for step in range(7):
        # Later batches pull down whoever leads.
        leaders = [r.title[1:] for r in read_published(spark, target).collect()] if step else []
        new = [("u", str(rng.randrange(40)), rng.randrange(3, 6), step) for _ in range(200 if step == 0 else 10)]
        new += [("u", m, 1, step) for m in leaders for _ in range(3)]
        ratings += new
        spark.createDataFrame(new, RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        start().awaitTermination(120)
        expected = top_rated_by_genre(spark.createDataFrame(ratings, RATINGS_SCHEMA), movies, 3).collect()
        assert_same_bag([tuple(r) for r in read_published(spark, target).collect()], [tuple(r) for r in expected])
        assert settled(spark.read.parquet(f"{target}/_contenders/batch_id={step}"))
    snapshots = os.listdir(f"{target}/_item_stats/_snapshot")
    assert 2 <= len(snapshots) < 7
