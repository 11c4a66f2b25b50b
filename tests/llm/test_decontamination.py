from __future__ import annotations

import hashlib
import random
import re

from reelstat.llm import decontamination
from reelstat.llm.decontamination import drop_contaminated, find_contamination, run_benchmark_contamination
from reelstat.sources.tables import read_table


def words_of(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items, size):
    windows = {}
    for item_id, text in items:
        words = words_of(text)
        n = min(size, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).add(item_id)
    out = {}
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if ids := windows.get(tuple(words[i:i + n])):
                    found |= ids
                    hit.update(range(i, i + n))
        out[doc_id] = (len(words), len(hit), found)
    return out


def test_matches_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    word = lambda: rng.choice(["The", "of", "é", "ß", "a"]) if rng.random() < 0.6 else f"w{rng.randrange(60)}"
    items = [(i, " ".join(word() for _ in range(rng.choice([0, 1, 3, 7, 9, 10, 11, 30])))) for i in range(40)]
    items += [(100, "a " * 25), (101, "A! a? " * 30), (102, None)]
    docs = []
    for i in range(80):
        parts = [" ".join(word() for _ in range(rng.randrange(0, 20))) for _ in range(4)]
        for _ in range(rng.randrange(0, 3)):
            text = (rng.choice(items)[1] or "").split()
            parts.insert(rng.randrange(5), " , ".join(text[rng.randrange(0, 4):]))
        docs.append((i, "\n".join(parts)))
    docs += [(200, "a " * 400), (201, None), (202, "..."), (203, "a")]
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    for chosen, limit in ((items, 64 << 20), ([i for i in items if len(words_of(i[1])) >= 10], 3000)):
        monkeypatch.setattr(decontamination, "BROADCAST_BYTES", limit)
        b = spark.createDataFrame(chosen, "item_id long, text string")
        found = {r.doc_id: (r.n_words, r.n_hit, set(r["items"])) for r in find_contamination(d, b).collect()}
        assert found == brute_force(docs, chosen, 10)


def test_documents_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = lambda name, key: [tuple(r) for r in read_table(spark, folder, name).select(key, "text").collect()]
    expected = brute_force(rows("documents", "doc_id"), rows("benchmark", "item_id"), 10)
    result = run_benchmark_contamination(spark, folder).collect()
    assert len(result) == len(expected) and any(r.contaminated for r in result)
    for r in result:
        n_words, n_hit, found = expected[r.doc_id]
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert tuple(r)[1:] == (n_words, n_hit, len(found), digest, n_hit > 0)


def test_odd_rows(spark):
    item = " ".join(f"b{i}" for i in range(12))
    docs = spark.createDataFrame([(None, item, "x"), (1, f"see {item}", "y"), (1, "short", "w"), (2, None, "z")], "doc_id long, text string, words string")
    benchmark = spark.createDataFrame([(None, item), (7, item), (7, item), (8, "")], "item_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in find_contamination(docs, benchmark).collect()}
    assert found == {None: (12, 12, [7]), 1: (13, 12, [7]), 2: (0, 0, [])}
    assert sorted(r.words for r in drop_contaminated(docs, benchmark).collect()) == ["w", "z"]
    assert {r.n_hit for r in find_contamination(docs, benchmark.limit(0)).collect()} == {0}
    assert find_contamination(docs.limit(0), benchmark).collect() == []


def test_plan_has_no_python_and_no_text_shuffle(spark, data_root):
    result = run_benchmark_contamination(spark, f"{data_root}/sf0.001")
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "SortMergeJoin" not in plan
