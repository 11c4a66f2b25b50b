from __future__ import annotations

import random
from itertools import combinations

from reelstat.plans.bundles import movies_liked_together

SCHEMA = "user_id string, item_id string, rating int, timestamp long"


def test_all_sets_equal_brute_force(spark):
    rng = random.Random(4)
    liked = {f"u{u}": {str(m) for m in range(1, 12) if rng.random() < 3 / (m + 2)} for u in range(70)}
    liked["all"] = {str(m) for m in range(1, 12)}
    rows = [(u, m, rng.choice((4, 5, 6)), 5) for u, items in liked.items() for m in items]
    # Ratings that have changed, are too low, or miss their value or time.
    rows += [(u, m, 5 if m not in items else 1, 2) for u, items in liked.items() for m in ("1", "2", "3")]
    rows += [(u, m, 3, 9) for u, items in liked.items() for m in {"1", "2", "3"} - items]
    rows += [("new", "1", None, 9), ("new", "2", 5, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    users = sum(map(bool, liked.values()))
    for min_users, percent in ((8, 1), (2, 25)):
        want = {}
        for size in range(2, 12):
            for items in combinations(sorted(map(str, range(1, 12))), size):
                n = sum(set(items) <= have for have in liked.values())
                if n >= min_users and n * 100 >= users * percent:
                    want[items] = (n, n / users)
        assert len(want) > 10
        found = movies_liked_together(df.union(df), min_users=min_users, min_percent=percent).collect()
        assert len(found) == len(want) and {tuple(r.item_ids): (r.user_count, r.user_share) for r in found} == want


def test_nothing_liked_often_enough(spark):
    df = spark.createDataFrame([("a", "1", 5, 1), ("a", "2", 5, 1), ("b", "1", 4, 1), ("b", "2", 4, 1)], SCHEMA)
    assert movies_liked_together(df).collect() == movies_liked_together(df.limit(0)).collect() == []
    assert [tuple(r) for r in movies_liked_together(df, min_users=2).collect()] == [(["1", "2"], 2, 1.0)]
