"""Mixing the sources of a corpus to target weights.

Every source gets a budget of words. As many complete epochs as fit into it come first:
each takes all documents of the source once. The rest of the budget is a weighted
sample without replacement after Efraimidis and Spirakis: each document draws an
exponential key, divided by its quality weight, and the documents with the smallest keys
are taken until their words fill the budget. Keys follow from ids, so reruns agree.

The order within a source is kept in a written table that is sorted over all
partitions. Running totals are summed per partition first, so no source is sorted or
summed up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.storage import save_shared
from reelstat.sources.tables import read_table

#: Quality weights of documents labelled good, labelled poor, and not labelled.
GOOD, POOR, UNKNOWN = 4.0, 1.0, 2.0


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def running_totals(rows: DataFrame, group: str, value: str, *order: str | Column) -> DataFrame:
    """`rows` with `before`: the sum of `value` over the rows of their group that come earlier in `order`."""
    ordered = save_shared(rows.orderBy(group, *order).withColumn("at", F.monotonically_increasing_id()), "ordered")
    # The upper bits of `at` are the number of the partition.
    ordered = ordered.withColumn("part", F.shiftright("at", 33))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(group, "part").agg(F.sum(value).alias("total")).select(
        F.col(group).alias("of"), F.col("part").alias("of_part"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy(group, "part").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ordered.withColumn("before", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(parts, F.col(group).eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
        .withColumn("before", F.col("before") + F.col("offset"))
        .drop("at", "part", "of", "of_part", "offset")
    )


def source_targets(sources: DataFrame, most_epochs: int = 3) -> DataFrame:
    """`sources` (source, source_size, weight) with `target`, each source's share of all sizes.

    No target is above `most_epochs` times the source's size. What that leaves over goes to the
    other sources by weight, until none is above.
    """
    most = F.col("source_size") * F.lit(float(most_epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, above = 0.0, True
    while above:
        full = most <= F.col("weight") * level
        taken, weight = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (total - (taken or 0)) / weight if weight else level
        above, level = raised > level, max(raised, level)
    return sources.withColumn("target", F.least(most, F.col("weight") * level))


def mix_sources(docs: DataFrame, weights: DataFrame, most_epochs: int = 3, seed: int = 0) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for each row of `docs`.

    `docs` has doc_id, source, size (words) and quality (a positive weight); `weights`
    has source and weight, one row for each source. `taken` is the number of words that the
    mix takes from the document: its size times the number of times that it is used.
    A source's documents are used equally often, or some of them once more. The
    sample stops where its words are nearest to the budget.

    A null source is a source, and null ids are ids. Rows that share an id draw the same key, and exact
    repeats of a row count as further documents. Documents without words are taken with none.
    """
    drawn = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**52)) + 0.5) / 2.0**52
    docs = save_shared(docs.select("doc_id", "source", "size", (-F.log(drawn) / F.col("quality")).alias("key")), "sizes")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.select(F.col("source").alias("of"), F.col("weight").cast("double").alias("weight"))
    targets = source_targets(
        save_shared(sizes.join(weights, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "sources"), most_epochs)
    targets = targets.select(F.col("source").alias("of"), "source_size", "target")
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sampled = F.col("before") + F.col("size") / 2 < F.col("target") - epochs * F.col("source_size")
    return running_totals(docs, "source", "size", "key", "doc_id", "size").join(
        targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("size") * (epochs + sampled.cast("int"))).cast("long").alias("taken"))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of all documents in which the sources, in order of their names, weigh 1, 2, 3, 1, 2, 3, ...

    Documents labelled as good are likelier to be used once more than others.
    """
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("labelled"), "quality")
    quality = F.when(F.col("quality") == 1, GOOD).when(F.col("quality") == 0, POOR).otherwise(UNKNOWN)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    docs = docs.join(labels, F.col("doc_id") == F.col("labelled"), "left").withColumn("quality", quality)
    names = read_table(spark, tables_dir, "documents").select("source").distinct().select(
        "source", F.lit(0).alias("all"), F.lit(1).alias("one"))
    weights = running_totals(names, "all", "one", F.col("source").asc_nulls_last()).select(
        "source", (F.col("before") % 3 + 1).alias("weight"))
    return mix_sources(docs, weights).select("doc_id", "size", "source_size", "target", "taken")
