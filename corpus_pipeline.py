"""A training corpus from raw documents: clean, free of copies and benchmarks, and tokenized.

Each stage takes the documents that the stage before it kept and returns documents
with the same columns; the last adds their tokens. Between stages the documents are
written as Parquet in the shared folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.bpe import encode_checked, read_ranks
from reelstat.llm.decontamination import drop_contaminated
from reelstat.llm.simhash_dedup import drop_near_duplicates
from reelstat.llm.storage import save_shared
from reelstat.llm.substring_dedup import remove_repeated_passages
from reelstat.llm.toxicity import drop_toxic, fit_toxicity, held_out
from reelstat.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    return drop_toxic(docs, fit_toxicity(docs, labels))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus out of the texts."""
    cut = remove_repeated_passages(docs)
    changed = F.col("n_removed") > 0
    return cut.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's tokens, after checking that they decode to the text."""
    return encode_checked(docs, read_ranks())


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("decontamination", without_benchmarks),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_shared(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
