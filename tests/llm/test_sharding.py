from __future__ import annotations

from collections import Counter

import pytest

from reelstat.llm.sharding import assign_shards, fill_table, run_document_shards


def test_table_is_even_and_stable():
    shards = [f"s{i}" for i in range(50)]
    table = fill_table(shards, 5003)
    counts = Counter(table)
    assert len(counts) == 50 and max(counts.values()) - min(counts.values()) <= 1
    without = fill_table(shards[:-1], 5003)
    moved = sum(a != b for a, b in zip(table, without) if a != 49)
    assert moved < 0.1 * len(table)
    with pytest.raises(ValueError):
        fill_table([])


def test_placement(spark, data_root):
    rows = run_document_shards(spark, f"{data_root}/sf0.1").collect()
    table = fill_table([f"shard-{i:03d}" for i in range(256)])
    assert len(rows) == 10000 and all(r.shard == f"shard-{table[r.slot]:03d}" for r in rows)
    assert max(Counter(r.shard for r in rows).values()) < 90
    plan = run_document_shards(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "Arrow" not in plan


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, "a", 1), (3, "b", None), (3, "b", None)], "id long, shard string, table_slot int")
    placed = assign_shards(rows, "id", ["x", "y"], 101)
    assert placed.columns == ["id", "table_slot", "slot", "shard"]
    found = placed.collect()
    assert len(found) == 3 and {r.shard for r in found} <= {"x", "y"} and len({r.shard for r in found if r.id == 3}) == 1
    assert assign_shards(rows.limit(0), "id", ["x"], 101).collect() == []
