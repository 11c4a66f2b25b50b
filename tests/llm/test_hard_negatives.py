from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from reelstat.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, is_anchor, positives=5, negatives=5, percent=80):
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows]
    out = []
    for anchor, vector, label in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in rows if i != anchor and len(v) == len(vector))
        for top, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and percent * -top <= 100 * -s[0] <= 100 * -top]
            out += [(anchor, positive, rank, i, -top, -s) for rank, (s, i, _) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def found(spark, rows, **limits):
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", shard string")
    return sorted(tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 10 == 0, **limits).collect())


def test_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 12))
    data = centres[rng.integers(0, 20, 3000)] + 0.4 * rng.normal(size=(3000, 12))
    rows = [(i, v, int(label)) for i, (v, label) in enumerate(zip(data.tolist(), rng.integers(0, 4, 3000)))]
    rows = rows[:400] + [r for r in rows[400:] if r[0] % 10]
    want = expected(rows, lambda i: i % 10 == 0)
    assert len(want) > 500 and found(spark, rows) == want
    assert found(spark, rows, positives=3, negatives=40, percent=50) == expected(rows, lambda i: i % 10 == 0, 3, 40, 50)


def test_many_ties(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v, i % 3) for i, v in enumerate(rng.integers(-1, 2, (600, 5)).astype(float).tolist())]
    assert found(spark, rows) == expected(rows, lambda i: i % 10 == 0)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    good = [(0, [1.0, 0.5], 1), (1, [1.0, 0.5], 1), (2, [1.0, 0.25], 2), (3, [0.0, 0.0], 2), (10, [0.0, 0.0], 1),
            (20, [1.0], 1), (21, [1.0], 1), (22, [0.9], 2), (30, [], 1), (31, [], 1), (32, [], 2), (-5, [1.0, 0.5], 2)]
    odd = [(4, None, 1), (5, [nan, 1.0], 2), (6, [inf, 1.0], 1), (7, [None, 1.0], 1), (8, [1.0, 0.5], None), (None, [1.0, 0.5], 2)]
    repeats = [good[0], good[1], good[2], (2, [9.0, 9.0], 3)]
    assert found(spark, good + odd + repeats) == expected(good, lambda i: i % 10 == 0)
    assert found(spark, []) == found(spark, odd) == []
