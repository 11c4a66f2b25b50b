from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from reelstat.llm import source_divergence as module
from reelstat.llm.source_divergence import run_source_divergence, source_divergence, split_terms
from reelstat.sources.tables import read_table


def expected(rows, least_docs=30, top_terms=50):
    """Every pair of sources compared over every term."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // total for t in kept}

        groups = {s: shares(c) for (of, s), c in counts.items() if of == lang}
        usual = shares(sum((c for (of, _), c in counts.items() if of == lang), Counter()))
        for s, own in groups.items():
            pairs = [(-sum(abs(own[t] - p[t]) for t in kept), other) for other, p in groups.items() if other != s]
            terms = [(usual[t] - own[t], t) for t in kept if counts[lang, s][t] and own[t] > usual[t]]
            for part, found in ("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms]):
                out += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_documents_table(spark, data_root, folder):
    docs = read_table(spark, f"{data_root}/{folder}", "documents").select("lang", "source", "text")
    assert sorted(map(tuple, run_source_divergence(spark, f"{data_root}/{folder}").collect())) == expected(docs.collect())


def test_small_blocks_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_TERMS", 50)
    monkeypatch.setattr(module, "_PIECE", 64)
    rng = random.Random(1)
    words = ["the", "The", "é", "ÉÀ", "x1y", "don't", "日本", *(f"w{chr(97 + i)}" for i in range(26))]
    rows = [(rng.choice(["en", "de"]), rng.choice("abcdefg"), " ".join(rng.choices(words, k=rng.randrange(60)))) for _ in range(400)]
    rows += [(None, None, None), ("en", None, "the"), ("", "", "the " * 3000), ("xx", "a", ""), ("xx", "b", "1 2"), ("yy", "a", "w" * 5000)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, n int")
    assert sorted(map(tuple, source_divergence(df, 10, 5).collect())) == expected(rows, 10, 5)
    assert sorted(map(tuple, source_divergence(df, 1).collect())) == expected(rows, 1)
    assert source_divergence(df.limit(0)).collect() == []


def test_long_texts_split_between_terms(monkeypatch):
    text = " ".join("ab" * (i % 7) + "é" for i in range(500)).encode() + b"Z" * 300
    monkeypatch.setattr(module, "_PIECE", 10)
    assert [t for terms in split_terms(text) for t in terms] == re.findall(rb"[a-z\x80-\xff]+", text.lower())
