"""How the sources of a corpus differ in their words.

Sources of one language are compared by the shares of the terms that they use, which shows
sources that repeat each other and sources with a vocabulary of their own.

Documents are indexed in one pass: a task counts terms in memory until a block is full
and then writes it out as a run sorted by term. The shuffle deals the runs to hash
shards of terms and merges them there, with a sort that can spill, into frequencies.

Two sources are compared without going through all terms for every pair. The difference
of terms that both lack is one product. Terms that one of them has follow from how
often it has which share. Only for terms that both have the sum is corrected, in a
stream over the terms.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.storage import save_shared
from reelstat.sources.tables import read_table

#: Terms of all sources together that a block holds before it is written out.
BLOCK_TERMS = 400_000
#: Bytes of a text that are split into terms at once.
_PIECE = 1 << 20
#: Shares count in billionths, and each term as if it had been seen this often before.
BILLION, PRIOR = 1_000_000_000, 5

# Letters, and everything beyond ASCII.
_TERM, _BETWEEN = re.compile(rb"[a-z\x80-\xff]+"), re.compile(rb"[^A-Za-z\x80-\xff]")
_RUN = "lang string, source string, term string, n long, docs long"


def split_terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, A-Z lower-cased, as one list for each piece of it."""
    start = 0
    while start < len(text):
        between = _BETWEEN.search(text, start + _PIECE)
        end = between.start() if between else len(text)
        yield _TERM.findall(text[start:end].lower())
        start = end


def index_runs(docs: DataFrame) -> DataFrame:
    """Blocks of (lang, source, term, n, docs): occurrences, and documents that have the term.

    Each source of a block also has a row with an empty term, so sources without terms are known.
    """

    def run(block: dict[tuple, tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        parts = []
        for (lang, source), (n, docs) in block.items():
            terms = pa.array([b"", *n], pa.binary()).cast(pa.string())
            parts.append(pa.table({
                "lang": pa.repeat(lang, len(terms)), "source": pa.repeat(source, len(terms)), "term": terms,
                "n": pa.array([0, *n.values()], pa.int64()), "docs": pa.array([0, *(docs[t] for t in n)], pa.int64())}))
        yield from pa.concat_tables(parts).sort_by([("lang", "ascending"), ("term", "ascending")]).to_batches(10_000)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            texts = batch["text"].cast(pa.large_string()).cast(pa.large_binary())
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
                n, docs = block[lang, source]
                size, seen = size - len(n), set()
                for terms in split_terms(text.as_py()):
                    n.update(terms)
                    seen.update(terms)
                docs.update(seen)
                size += len(n)
                if size >= BLOCK_TERMS:
                    yield from run(block)
                    block.clear()
                    size = 0
        if block:
            yield from run(block)

    given = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]
    return docs.select(*given).mapInArrow(index, _RUN)


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(BILLION * (n + PRIOR) / (total + PRIOR * terms)), exactly."""
    above = (n + PRIOR).cast("decimal(28,0)") * F.lit(BILLION).cast("decimal(10,0)")
    below = F.greatest(total + PRIOR * terms, F.lit(1)).cast("decimal(28,0)")
    return F.call_function("div", above, below) + 1


def _shared_terms(shares: DataFrame) -> DataFrame:
    """(low, high, correction) for the ids of two sources, summed over the terms that both have.

    A correction puts the difference of both shares in place of the differences that
    count each of them against a source without the term.
    """

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, lengths = batch["found"].flatten(), batch["found"].value_lengths().to_numpy()
            source, share, absent = (found.field(c).to_numpy() for c in ("id", "share", "absent"))
            sources, code = np.unique(source, return_inverse=True)
            left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(source))
            for step in range(1, lengths.max(initial=0)):
                i = np.flatnonzero(left > step)
                j = i + step
                value = (np.abs(share[i] - share[j]) - np.abs(share[i] - absent[j])
                         - np.abs(absent[i] - share[j]) + np.abs(absent[i] - absent[j]))
                pairs, at = np.unique(code[i] * len(sources) + code[j], return_inverse=True)
                sums = np.zeros(len(pairs), dtype=np.int64)
                np.add.at(sums, at, value)
                a, b = np.divmod(pairs, len(sources))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (sources[a], sources[b], sums)], ["low", "high", "correction"])

    by_term = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("id", "share", "absent"))).alias("found"))
    parts = by_term.select("found").mapInArrow(correct, "low long, high long, correction long")
    return parts.groupBy("low", "high").agg(F.sum("correction").alias("correction"))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """(lang, source, item, value) for each source and each other one of its language."""
    profiles = shares.groupBy("id", "share").agg(F.count("*").alias("terms")).groupBy("id").agg(
        F.collect_list(F.struct("share", "terms")).alias("profile"))
    groups = groups.join(profiles, "id", "left").select("lang", "terms", F.struct("id", "source", "absent", "profile").alias("a"))
    both_absent = F.abs(F.col("a.absent") - F.col("b.absent"))

    def only_in(one: str, other: str) -> Column:
        """What the terms of `one` differ by from a source without them, beyond `both_absent`."""
        terms = F.coalesce(F.col(f"{one}.profile"), F.array().cast("array<struct<share: long, terms: long>>"))
        return F.aggregate(terms, F.lit(0).cast("long"), lambda total, x: total + x["terms"] * (
            F.abs(x["share"] - F.col(f"{other}.absent")) - both_absent))

    pairs = groups.join(groups.select("lang", F.col("a").alias("b")), "lang").where("a.id < b.id").select(
        "lang", F.col("a.source").alias("one"), F.col("b.source").alias("other"), F.col("a.id").alias("low"), F.col("b.id").alias("high"),
        (F.col("terms") * both_absent + only_in("a", "b") + only_in("b", "a")).alias("value"))
    pairs = pairs.join(_shared_terms(shares), ["low", "high"], "left").withColumn(
        "value", F.col("value") + F.coalesce("correction", F.lit(0)))
    ways = F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")),
                   F.struct(F.col("other").alias("source"), F.col("one").alias("item")))
    return pairs.select("lang", "value", F.explode(ways).alias("way")).select("lang", "way.source", "way.item", "value")


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank) for each source of each language in `docs`.

    `docs` has lang, source and text; nulls count as empty strings. Terms are runs of
    letters and of characters beyond ASCII, of which those in at least `least_docs`
    documents of a language count. A term's share is smoothed and in billionths.

    In part `pair`, `item` is another source, and `value` the sum of differences of all
    shares. In part `term`, `item` is a term that is more frequent in the source than in
    its language, and `value` by how much; the first `top_terms` are returned. Ranks go by
    value downwards, ties by item. A language without any such term has pairs of value 0.
    """
    runs = index_runs(docs).repartition("lang", "term")
    postings = runs.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    frequencies = save_shared(
        postings.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("postings"))
        .where((F.col("docs") >= least_docs) | (F.col("term") == "")), "frequencies")

    languages = frequencies.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("terms"), F.sum("total").alias("lang_size"))
    found = frequencies.select("lang", "term", "total", F.inline("postings"))
    groups = found.groupBy("lang", "source").agg(F.sum("n").alias("size")).join(languages, "lang")
    groups = save_shared(groups.select(
        "*", _share(F.lit(0), F.col("size"), F.col("terms")).alias("absent"), F.monotonically_increasing_id().alias("id")), "sources")
    shares = save_shared(found.where("term != ''").join(groups, ["lang", "source"]).select(
        "lang", "source", "id", "term", "absent", _share(F.col("n"), F.col("size"), F.col("terms")).alias("share"),
        _share(F.col("total"), F.col("lang_size"), F.col("terms")).alias("usual")), "shares")

    terms = shares.where("share > usual").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = _pairs(groups, shares).withColumn("part", F.lit("pair")).withColumn("rank", rank).select(columns)
    terms = terms.withColumn("part", F.lit("term")).withColumn("rank", rank).where(F.col("rank") <= top_terms).select(columns)
    return pairs.unionByName(terms)


def run_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sources of all documents, compared within each language."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
