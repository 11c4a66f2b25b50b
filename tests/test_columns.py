"""Shared column expressions at their edges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelstat.functions.columns import (
    age_band,
    in_valid_time_range,
    round_half_up,
    utc_month,
    utc_year,
)
from reelstat.operators.stats import latest_ratings


def test_time_edges(spark):
    rows = [
        (946_684_799,),    # 1999-12-31 23:59:59 UTC
        (946_684_800,),    # 2000-01-01 00:00:00 UTC
        (1_706_745_599,),  # 2024-01-31 23:59:59 UTC
        (1_706_745_600,),  # 2024-02-01 00:00:00 UTC
        (4_102_444_799,),  # 2099-12-31 23:59:59 UTC
        (4_102_444_800,),  # 2100-01-01 00:00:00 UTC
        (1_706_745_600_000,),  # milliseconds delivered as seconds
        (None,),
    ]
    df = spark.createDataFrame(rows, "ts long")
    out = df.select(
        in_valid_time_range("ts").alias("ok"),
        F.when(in_valid_time_range("ts"), utc_month("ts")).alias("month"),
        F.when(in_valid_time_range("ts"), utc_year("ts")).alias("year"),
    ).collect()
    assert [r.ok for r in out] == [False, True, True, True, True, False, False, False]
    assert out[1].month == dt.date(2000, 1, 1) and out[1].year == 2000
    assert out[2].month == dt.date(2024, 1, 1)
    assert out[3].month == dt.date(2024, 2, 1)
    assert out[4].year == 2099


def test_month_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(1_706_745_599,)], "ts long")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_month("ts")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_age_bands_and_rounding(spark):
    df = spark.createDataFrame([(34,), (999,), (-1,), (0,), (None,)], "age int")
    assert [r[0] for r in df.select(age_band("age")).collect()] == [30, 990, -10, 0, None]
    values = spark.createDataFrame([(4.66665,), (2.5,), (4.333333,)], "v double")
    assert [r[0] for r in values.select(round_half_up("v", 0)).collect()] == [5.0, 3.0, 4.0]


def test_latest_rating_breaks_time_ties_by_rating(spark):
    rows = [
        ("u", "m", 3, 100), ("u", "m", 5, 200), ("u", "m", 2, 200),
        ("u", "n", -1, 50), ("u", "n", None, 60), ("u", "n", 10, None),
        ("v", "m", 4, 1_700_000_000_000),
    ]
    df = spark.createDataFrame(rows, "user_id string, item_id string, rating int, timestamp long")
    got = {(r.user_id, r.item_id): (r.rating, r.timestamp)
           for r in latest_ratings(df, ["user_id", "item_id"]).collect()}
    assert got == {("u", "m"): (5, 200), ("u", "n"): (-1, 50), ("v", "m"): (4, 1_700_000_000_000)}
