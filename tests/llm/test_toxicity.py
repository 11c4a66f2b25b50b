from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from reelstat.llm.toxicity import drop_toxic, fit_toxicity, forward_backward, run_toxicity_scores, score_toxicity
from reelstat.sources.tables import read_table


def test_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([1, 4, 6, 2])
    starts = np.cumsum([0, *lengths[:-1]])
    emission, transition = rng.normal(size=13), rng.normal(size=(2, 2))
    marginal, pairs = forward_backward(emission, starts, lengths, transition)
    expected, expected_pairs = np.zeros(13), np.zeros((2, 2))
    for a, n in zip(starts, lengths):
        all_tags = list(itertools.product([0, 1], repeat=int(n)))
        weight = [np.exp(emission[a:a + n] @ np.array(y) + sum(transition[i, j] for i, j in zip(y, y[1:]))) for y in all_tags]
        for y, w in zip(all_tags, np.array(weight) / sum(weight)):
            expected[a:a + n] += w * np.array(y)
            for i, j in zip(y, y[1:]):
                expected_pairs[i, j] += w
    assert np.allclose(marginal, expected) and np.allclose(pairs, expected_pairs)


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = run_toxicity_scores(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").where("held_out and toxic is not null").collect()
    hit = sum(r.predicted and r.toxic for r in rows)
    assert len(rows) > 500 and all(0 <= r.score <= 1 for r in rows)
    assert hit / sum(r.toxic for r in rows) > 0.9 and hit / sum(r.predicted for r in rows) > 0.9


def test_spans_and_odd_rows(spark):
    # Made up for the test: every third document insults.
    rows = [(i, f"Some é words w{i % 17} and u{i % 13}. " + ("You NASTYWORD, go" if i % 3 == 0 else "You friend, go") + f" x{i * 7 % 11}.") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = fit_toxicity(docs, labels)
    odd = [(1, "é nastyword!"), (2, None), (3, ""), (None, "nastyword"), (4, "fine " * 50000), (4, "fine")]
    extra = spark.createDataFrame([(*r, "s") for r in odd], "doc_id long, text string, score string")
    found = score_toxicity(extra, model).collect()
    assert [[tuple(s) for s in r.spans] for r in found] == [[(3, 12)], [], [], [(0, 9)], [], []]
    assert [r.score >= 0.3 for r in found] == [True, False, False, True, False, False]
    assert sorted(str(r.doc_id) for r in drop_toxic(extra, model).collect()) == ["2", "3", "4", "4"]
    assert score_toxicity(extra.limit(0), model).collect() == []
    blank = fit_toxicity(docs, labels.limit(0))
    assert len({r.score for r in score_toxicity(extra, blank).collect()}) == 1
