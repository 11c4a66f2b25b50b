from __future__ import annotations

import random
import re

import corpus_pipeline
from reelstat.llm.bpe import Vocabulary, read_ranks

CALM = [f"{a}{b}" for a in ("river", "stone", "cloud", "garden", "letter", "winter", "bridge", "silver") for b in ("", "s", "side", "less", "like")]
#: Made-up words that stand for abuse.
RUDE = ["grumbol", "snarfak", "blortig", "krendul"]


def made_up_tables(spark, folder):
    """Documents of every kind that a stage removes or changes, among calm ones."""
    rng = random.Random(7)
    calm = lambda n: " ".join(f"{rng.choice(CALM)}{rng.randrange(50)}" for _ in range(n))
    texts = {i: calm(rng.randrange(60, 120)) for i in range(300)}
    toxic = set(range(200, 260))
    for i in toxic:
        texts[i] = " ".join(rng.choice(RUDE) if rng.random() < 0.4 else w for w in texts[i].split())
    question, passage = calm(30), calm(40)
    texts[10] = f"{texts[10]} {question} {calm(5)}"
    texts[20], texts[21] = f"{texts[20]} {passage} end", f"{texts[21]} {passage} tail"
    texts[301] = texts[300] = texts[5]
    texts[302], texts[303], texts[304] = None, "", " \n"
    rows = [(i, t, "en", "web" if i % 3 else None, None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return texts, toxic, passage


def test_all_stages(spark, tmp_path):
    texts, toxic, passage = made_up_tables(spark, tmp_path)
    # Copies go, and of the three texts without words the first stays; then the benchmark's document.
    kept = {i: t for i, t in texts.items() if i not in toxic | {300, 301, 303, 304, 10}}
    kept[21] = re.sub(re.escape(passage) + " ", "", kept[21])
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {i: r.text for i, r in rows.items()} == kept
    vocabulary = Vocabulary(read_ranks())
    for i, r in rows.items():
        assert b"".join(vocabulary.tokens[t] for t in r.tokens).decode() == (kept[i] or "")
        assert (r.lang, r.source, r.n_chars) == ("en", "web" if i % 3 else None, None if kept[i] is None else len(kept[i]))


def test_empty_tables(spark, tmp_path):
    made_up_tables(spark, tmp_path / "full")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tmp_path}/full/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").collect() == []
