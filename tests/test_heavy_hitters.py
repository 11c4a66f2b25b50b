from __future__ import annotations

from collections import Counter
from datetime import UTC, date, datetime

import pytest

from reelstat.plans.approximate import monthly_heavy_hitters


def exact_counts(rows):
    """Rows per month, and per month, kind and id."""
    months, ids = Counter(), Counter()
    for user, item, _, time in rows:
        if time is not None and 946_684_800 <= time < 4_102_444_800:
            month = datetime.fromtimestamp(time, UTC).date().replace(day=1)
            months[month] += 1
            ids[month, "user", user] += 1
            ids[month, "movie", item] += 1
    return months, ids


def check(found, rows):
    months, ids = exact_counts(rows)
    got = {(r.month, r.kind, r.id): r.row_estimate for r in found}
    assert len(got) == len(found)
    assert {key for key, n in ids.items() if n * 100 >= months[key[0]]} <= set(got)
    for key, estimate in got.items():
        assert ids[key] >= 0.009 * months[key[0]] and abs(estimate - ids[key]) <= 0.1 * ids[key]
    return got


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tables_within_the_error(spark, data_root, folder):
    ratings = spark.read.parquet(f"{data_root}/{folder}/ratings.parquet")
    assert check(monthly_heavy_hitters(ratings).collect(), [tuple(r) for r in ratings.collect()])


def test_more_ids_than_are_tracked(spark):
    start = 1_700_000_000
    ratings = spark.range(400_000, numPartitions=6).selectExpr(
        # Users "0" to "19" have 1.25% each, and 20 others just under 0.9%; the rest come once.
        "CASE WHEN id % 80 < 20 THEN string(id % 80) WHEN id % 113 < 20 THEN 'u' || id % 113 ELSE 'x' || id END AS user_id",
        "'i' || id AS item_id", "CAST(NULL AS INT) AS rating", f"CAST({start} AS BIGINT) AS timestamp")
    found = check(monthly_heavy_hitters(ratings).collect(), [tuple(r) for r in ratings.collect()])
    assert set(found) == {(date(2023, 11, 1), "user", str(u)) for u in range(20)}


def test_rows_without_a_valid_time_do_not_count(spark):
    rows = [("a", "1", 5, None), ("b", "1", 5, 1_700_000_000_000), ("c", "1", None, 946_684_800)]
    df = spark.createDataFrame(rows, "user_id string, item_id string, rating int, timestamp long")
    assert {(r.kind, r.id, r.row_estimate) for r in monthly_heavy_hitters(df).collect()} == {("user", "c", 1.0), ("movie", "1", 1.0)}
    assert monthly_heavy_hitters(df.limit(0)).collect() == []
