from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from reelstat.llm import simhash_dedup
from reelstat.llm.components import connected_components
from reelstat.llm.simhash_dedup import drop_near_duplicates, fingerprint_links, near_duplicate_groups, run_simhash_groups
from reelstat.sources.tables import read_table


def slow_simhash(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.translate({i: " " for i in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints, max_bits=4):
    """First member of each fingerprint's component, by comparing all pairs."""
    values = np.array(prints, dtype=np.uint64)
    label = list(range(len(values)))
    for i in range(len(values)):
        todo = [i] if label[i] == i else []
        while todo:
            for j in np.flatnonzero(np.bitwise_count(values ^ values[todo.pop()]) <= max_bits):
                if label[j] > i:
                    label[j] = i
                    todo.append(j)
    return label


def test_documents_table(spark, data_root):
    folder = f"{data_root}/sf0.1"
    texts = sorted(tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect())
    rows = {r.doc_id: r for r in run_simhash_groups(spark, folder).collect()}
    assert len(rows) == len(texts)
    for doc_id, text in texts[:300]:
        assert rows[doc_id].fingerprint == f"{slow_simhash(text):016x}"
    label = slow_components([int(rows[d].fingerprint, 16) for d, _ in texts])
    assert [rows[d].component_id for d, _ in texts] == [texts[i][0] for i in label]


def test_links_connect_all_near_fingerprints(spark, monkeypatch):
    rng = random.Random(5)
    near = lambda x, bits: x ^ sum(1 << b for b in rng.sample(range(64), bits))
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = {near(c, rng.randrange(0, 7)) for c in centres for _ in range(60)} | {0, 2**64 - 1}
    prints = sorted(p - 2**64 if p >= 2**63 else p for p in prints)
    monkeypatch.setattr(simhash_dedup, "BLOCK", 50)
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for max_bits in (0, 1, 2, 3, 4, 5, 6):
        found = {r.node: r.component for r in connected_components(fingerprint_links(df, max_bits)).collect()}
        label = slow_components([p % 2**64 for p in prints], max_bits)
        assert [found.get(p, p) for p in prints] == [prints[i] for i in label]


def test_components_of_long_chains(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(links).collect()} == {0}
    assert connected_components(links.limit(0)).collect() == []


def test_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(None, "only text", "a"), (3, text, "b"), (1, text.upper(), "c"), (7, None, "d"), (5, " ", "e"), (9, "x", "f"), (9, "x", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert groups == {None: None, 3: 1, 1: 1, 7: 5, 5: 5, 9: 9}
    unnamed = spark.createDataFrame([(None, "x", "g"), (None, "only text", "a")], docs.schema)
    kept = drop_near_duplicates(docs.unionByName(unnamed))
    assert kept.columns == docs.columns
    assert sorted(r.component_id for r in kept.collect()) == ["a", "c", "e", "f"]
    assert near_duplicate_groups(docs.limit(0)).collect() == []
