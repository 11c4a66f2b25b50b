from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelstat.llm.source_mixing import count_words, mix_sources, run_source_mix, running_totals, source_targets
from reelstat.sources.tables import read_table


def targets(sizes, weights, most=3):
    """Shares by weight; sources above their limit get it, and the others share the rest anew."""
    fixed = {}
    while True:
        free = {s for s in sizes if s not in fixed}
        level = (sum(sizes.values()) - sum(fixed.values())) / (sum(weights[s] for s in free) or 1)
        above = {s: most * sizes[s] for s in free if level * weights[s] > most * sizes[s]}
        if not above:
            return fixed | {s: level * weights[s] for s in free}
        fixed |= above


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_documents_table(spark, data_root, folder):
    docs = read_table(spark, f"{data_root}/{folder}", "documents").select("doc_id", "text", "source").collect()
    size = {d.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", d.text or "")) for d in docs}
    source, sizes = {d.doc_id: d.source for d in docs}, defaultdict(int)
    for d in docs:
        sizes[d.source] += size[d.doc_id]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = targets(sizes, {s: i % 3 + 1 for i, s in enumerate(names)})
    rows = run_source_mix(spark, f"{data_root}/{folder}").collect()
    assert sorted(r.doc_id for r in rows) == sorted(size)
    taken, longest, times = defaultdict(int), defaultdict(int), defaultdict(set)
    for r in rows:
        s = source[r.doc_id]
        assert r.size == size[r.doc_id] and r.source_size == sizes[s] and r.target == pytest.approx(want[s])
        taken[s] += r.taken
        longest[s] = max(longest[s], r.size)
        if r.size:
            assert r.taken % r.size == 0
            times[s].add(r.taken // r.size)
    for s in sizes:
        assert abs(taken[s] - want[s]) <= longest[s] / 2 + 1e-6
        assert max(times[s]) <= 3 and max(times[s]) - min(times[s]) <= 1
    assert sorted(map(tuple, run_source_mix(spark, f"{data_root}/{folder}").collect())) == sorted(map(tuple, rows))


def test_better_documents_are_sampled_more_often(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "a").otherwise("b").alias("source"),
        F.lit(10).cast("long").alias("size"), F.when(F.col("id") % 2 == 0, 4.0).otherwise(1.0).alias("quality"))
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "source string, weight double")
    rows = mix_sources(docs, weights).where("source = 'a'").collect()
    good, poor = (sum(r.taken for r in rows if r.doc_id % 2 == odd) for odd in (0, 1))
    assert good + poor == 10000 and good > 2.5 * poor


def test_running_totals(spark):
    rows = [(None if i % 5 == 0 else "ab"[i % 2], i * 37 % 101, i) for i in range(3000)]
    got = running_totals(spark.createDataFrame(rows, "g string, k int, v long"), "g", "v", "k", "v").collect()
    sums = defaultdict(int)
    want = []
    for g, k, v in sorted(rows, key=lambda r: (r[0] or "", r[1], r[2])):
        want.append((g, k, v, sums[g]))
        sums[g] += v
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_targets_and_odd_rows(spark):
    table = lambda rows: spark.createDataFrame(rows, "source string, source_size long, weight double")
    rows = [("a", 10, 1.0), ("b", 20, 30.0), (None, 1000, 1.0), ("d", 0, 5.0), ("e", 40, 20.0)]
    got = {r.source: r.target for r in source_targets(table(rows)).collect()}
    assert got == pytest.approx(targets({r[0]: r[1] for r in rows}, {r[0]: r[2] for r in rows}))
    assert sum(got.values()) == pytest.approx(1070)
    assert [r.target for r in source_targets(table([("a", 0, 1.0)])).collect()] == [0]
    assert source_targets(table([])).collect() == []

    docs = spark.createDataFrame(
        [(1, "a", "x y"), (1, "a", "x y"), (None, None, " \t"), (2, None, None), (3, "b", "z " * 200_000), (4, "", "  é")],
        "doc_id long, source string, text string").select("*", count_words(F.col("text")).alias("size"), F.lit(1.0).alias("quality"))
    weights = docs.select("source").distinct().withColumn("weight", F.lit(1))
    got = {(r.doc_id, r.source, r.size) for r in mix_sources(docs, weights).collect()}
    assert got == {(1, "a", 2), (None, None, 0), (2, None, 0), (3, "b", 200_000), (4, "", 2)}
    assert mix_sources(docs.limit(0), weights.limit(0)).collect() == []
