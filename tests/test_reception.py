from __future__ import annotations

import random
from datetime import UTC, date, datetime
from itertools import combinations
from statistics import fmean

import numpy as np

from reelstat.plans.reception import cheapest_periods, reception_shifts

SCHEMA = "user_id string, item_id string, rating int, timestamp long"


def cost_of(months, starts, period_cost):
    """Cost of a division, straight from its definition."""
    cost = 0
    for start, end in zip(starts, [*starts[1:], len(months)]):
        ratings = [r for month in months[start:end] for r in month]
        cost += period_cost + sum((r - fmean(ratings)) ** 2 for r in ratings)
    return cost


def test_no_division_is_cheaper():
    rng = random.Random(3)
    several = 0
    for _ in range(150):
        months = [rng.choices(range(1, 6), [rng.random() for _ in range(5)], k=rng.randrange(1, 30)) for _ in range(rng.randrange(1, 9))]
        found = cheapest_periods(np.array([len(m) for m in months]), np.array([sum(m) for m in months]), 10)
        least = min(cost_of(months, [0, *rest], 10) for k in range(len(months)) for rest in combinations(range(1, len(months)), k))
        assert found[0] == 0 and abs(cost_of(months, found, 10) - least) < 1e-6
        several += len(found) > 1
    assert several > 30


def at(year, month, day=15):
    return int(datetime(year, month, day, tzinfo=UTC).timestamp())


def test_planted_shifts_are_found_and_steady_movies_are_not(spark):
    rows = []
    for k in range(24):
        time = at(2023 + k // 12, k % 12 + 1)
        rows += [(f"u{i}", "steady", 2 + i % 3, time) for i in range(9)]
        rows += [(f"u{i}", "falls", (5 if k < 9 else 2) - i % 2, time) for i in range(10) if k != 9]
        rows += [(f"u{i}", "rare", 1 if k < 12 else 5, time) for i in range(2)]
    rows += [("v", "falls", 6, at(2023, 10)), ("v", "falls", None, at(2023, 10)), ("v", "falls", 1, None), ("v", "falls", 1, at(2023, 10) * 1000)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in reception_shifts(df).collect()] == [("falls", date(2023, 11, 1), 140, 1.5, 4.5)]
    assert [r.item_id for r in reception_shifts(df, min_ratings=48).orderBy("item_id").collect()] == ["falls", "rare"]
    assert reception_shifts(df.limit(0)).collect() == []


def test_periods_of_a_table_hold_its_ratings(spark, data_root):
    ratings = spark.read.parquet(f"{data_root}/sf0.01/ratings.parquet")
    by_month = {}
    for r in ratings.collect():
        if r.rating in range(1, 6) and r.timestamp is not None and at(2000, 1, 1) <= r.timestamp < at(2100, 1, 1):
            month = datetime.fromtimestamp(r.timestamp, UTC).date().replace(day=1)
            by_month.setdefault(r.item_id, {}).setdefault(month, []).append(r.rating)
    rows = reception_shifts(ratings).orderBy("item_id", "month").collect()
    assert rows
    for item in {r.item_id for r in rows}:
        months = sorted(by_month[item])
        starts = [months[0], *[r.month for r in rows if r.item_id == item]]
        periods = [[x for m in months if a <= m < b for x in by_month[item][m]] for a, b in zip(starts, [*starts[1:], date.max])]
        assert sum(map(len, periods)) >= 50
        want = [(len(p), fmean(p), fmean(before)) for before, p in zip(periods, periods[1:])]
        got = [(r.rating_count, r.avg_rating, r.previous_avg_rating) for r in rows if r.item_id == item]
        assert np.allclose(got, want, rtol=1e-12)
