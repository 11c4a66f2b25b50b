from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from reelstat.operators.stats import item_stats
from reelstat.sources.ratings_table import (
    BUCKETS,
    bucket_of,
    create_ratings_table,
    load_delivery,
    loaded_deliveries,
    read_ratings_table,
    write_delivery,
)
from tests.conftest import assert_same_bag


@pytest.fixture
def table(spark, tmp_path):
    name = f"ratings_{uuid.uuid4().hex}"
    yield name, str(tmp_path / "table")
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_deliveries_are_loaded_once(spark, data_root, table):
    ratings = spark.read.parquet(f"{data_root}/odd/ratings.parquet")
    parts = {f"2024/{i} é": ratings.where(F.pmod(F.xxhash64("user_id"), F.lit(3)) == i) for i in range(3)}
    create_ratings_table(spark, *table)
    assert read_ratings_table(spark, *table).count() == 0
    # A load that stops half-way leaves rows, but no mark.
    write_delivery(parts["2024/1 é"].limit(500), table[0], "2024/1 é")
    assert loaded_deliveries(spark, table[1]) == [] and read_ratings_table(spark, *table).count() == 0
    assert [load_delivery(df, *table, name) for name, df in parts.items()] == [True] * 3
    assert not load_delivery(parts["2024/0 é"], *table, "2024/0 é")
    assert loaded_deliveries(spark, table[1]) == sorted(parts)
    assert_same_bag([tuple(r) for r in read_ratings_table(spark, *table).collect()], [tuple(r) for r in ratings.collect()])


def test_jobs_by_movie_do_not_shuffle_ratings(spark, data_root, table):
    ratings = spark.read.parquet(f"{data_root}/sf0.001/ratings.parquet")
    for name in ("a", "b"):
        load_delivery(ratings, *table, name)
    stored = read_ratings_table(spark, *table)
    stats = item_stats(stored)
    assert "Exchange" not in stats._jdf.queryExecution().executedPlan().toString()
    joined = stored.hint("merge").join(stats, "item_id")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert_same_bag([tuple(r) for r in stats.collect()],
                    [tuple(r) for r in item_stats(ratings.union(ratings)).collect()])
    files = spark.table(table[0]).select(bucket_of("item_id").alias("bucket"), F.input_file_name().alias("file")).distinct().collect()
    assert all(int(r.file.rsplit("_", 1)[1].split(".")[0]) == r.bucket for r in files) and len({r.bucket for r in files}) == BUCKETS
