from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from reelstat.llm.nearest_neighbours import build_index, nearest, run_nearest_vectors
from reelstat.sources.tables import read_table


def recall(vectors, rows, k=20):
    ids, data = np.array([v[0] for v in vectors]), np.array([v[1] for v in vectors], dtype=np.float64)
    found = {}
    for r in rows:
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = total = 0
    for query, got in found.items():
        score = data @ data[ids == query][0]
        best = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:k]
        assert [g[0] for g in sorted(got)] == list(range(1, len(best) + 1))
        assert all(abs(s - score[ids == v][0]) < 1e-12 for _, v, s in got)
        hits += len({v for _, v, _ in got} & set(ids[best]))
        total += len(best)
    return hits / total, len(found)


def test_embeddings_table(spark, data_root):
    for folder in (f"{data_root}/sf0.01", f"{data_root}/sf0.1"):
        vectors = [(r.vec_id, r.embedding) for r in read_table(spark, folder, "embeddings").collect()]
        share, queries = recall(vectors, run_nearest_vectors(spark, folder).collect())
        assert share > 0.95 and queries == sum(v % 20 == 0 for v, _ in vectors)


def test_vectors_of_any_length_in_many_shards(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(20000, 16)) * rng.uniform(0.5, 2, (20000, 1))
    vectors = [(i, v) for i, v in enumerate(data.astype(np.float32).tolist())]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    share, queries = recall(vectors, nearest(build_index(df), df.where("vec_id % 400 = 0")).collect())
    assert share > 0.9 and queries == 50


def test_copies_of_a_vector_are_all_found(spark):
    rng = np.random.default_rng(3)
    for rows in (4000, 9000):
        # Whole numbers keep scores exact. No vector is longer than the copies, so they find each other first.
        data = rng.integers(-9, 10, (rows, 16)).astype(np.float64)
        copies = np.sort(rng.choice(rows, 60, replace=False))
        data[copies] = rng.choice([-9, 9], 16)
        df = spark.createDataFrame(list(enumerate(data.tolist())), "vec_id long, embedding array<float>")
        index = build_index(df)
        for k in (20, 70):
            found = nearest(index, df.where(F.col("vec_id").isin(copies.tolist())), k).collect()
            for query in copies:
                got = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query]
                assert len(got) == k and got[:59] == copies[copies != query].tolist()[:k]


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (7, [None, 1.0]), (8, []), (9, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (10, [-1.0, 0.5])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, shard string")
    found = sorted(tuple(r) for r in nearest(build_index(df), df).collect())
    assert [r[:3] for r in found if r[0] in (1, 9)] == [(1, 1, 0), (1, 2, 2), (1, 3, 10)]
    assert {r[0] for r in found} == {0, 1, 2, 10}
    assert nearest(build_index(df.limit(0)), df).collect() == []
