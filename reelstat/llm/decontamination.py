"""Benchmark passages in training documents, found with Spark's own functions.

A document is contaminated if it holds a window of a benchmark item: `window_words`
consecutive words of the item, or the whole item if it is shorter.

Method: winnowing. Of every window of a text only the word k-gram with the smallest
hash is kept as a seed, so a shared window has the same seed in both texts and none
is missed. Documents' seeds are joined with the benchmark's, and each hit is extended
word by word as far as a window that holds the seed can reach. Words are compared
themselves, so hashes only propose. A shorter item's seed is its longest word.

The benchmark's seeds are broadcast. They are measured first; a benchmark with more
than `BROADCAST_BYTES` of them is cut into blocks that are broadcast in turn. So
documents are never shuffled, only their hits are.
"""

from __future__ import annotations

import functools
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.storage import save_shared
from reelstat.sources.tables import read_table

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_BYTES = 64 << 20


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; `lower` does the same, and faster, where all is ASCII."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_list(text: Column) -> Column:
    """Words of a text. Splitting takes linear time, unlike `regexp_extract_all`, which copies the text for each match."""
    line = F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS, " ")
    return F.array_remove(F.split(line, " "), "")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, however often `use` refers to it."""
    return F.transform(F.array(value), use)[0]


def _winnowed(words: Column, window: int) -> Column:
    """(hash << 32 | position from 1) of the seed of each window of the text."""
    gram = _seed_words(window)
    span = window - gram + 1
    numbered = lambda i: F.shiftleft(F.xxhash64(F.slice(words, i, gram)).bitwiseAND(0x7FFFFFFF), 32).bitwiseOR(i.cast("long"))
    minima = lambda grams: F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size(grams) - span + 1), lambda i: F.array_min(F.slice(grams, i, span))))
    return F.when(F.size(words) >= window, _let(
        F.transform(F.sequence(F.lit(1), F.size(words) - gram + 1), numbered), minima,
    )).otherwise(F.array().cast("array<bigint>"))


def _each_word(words: Column) -> Column:
    return F.transform(words, lambda w, i: F.shiftleft(F.xxhash64(F.array(w)).bitwiseAND(0x7FFFFFFF), 32).bitwiseOR((i + 1).cast("long")))


def _seed_words(window: int) -> int:
    return (window + 1) // 2


def benchmark_seeds(benchmark: DataFrame, window: int) -> DataFrame:
    """Seeds of `benchmark` (item_id, text) with the words around them that a window can reach."""
    gram = _seed_words(window)
    items = benchmark.select("item_id", word_list(F.col("text")).alias("words")).where(F.size("words") > 0)
    long = items.where(F.size("words") >= window).select(
        "item_id", "words", F.explode(_winnowed(F.col("words"), window)).alias("seed"),
        F.lit(gram).alias("gram"), F.lit(window - gram).alias("reach"), F.lit(window).alias("need"))
    longest = F.array_position(F.transform("words", F.length), F.array_max(F.transform("words", F.length))).cast("int")
    short = items.where(F.size("words") < window).select(
        "item_id", "words", _each_word(F.col("words"))[longest - 1].alias("seed"),
        F.lit(1).alias("gram"), F.size("words").alias("reach"), F.size("words").alias("need"))
    at = F.col("seed").bitwiseAND(0xFFFFFFFF).cast("int")
    before = F.slice("words", F.greatest(at - F.col("reach"), F.lit(1)), F.least(F.col("reach"), at - 1))
    return long.unionByName(short).select(
        "item_id", F.shiftright("seed", 32).alias("hash"), "need",
        F.slice("words", at, F.col("gram")).alias("seed_words"), F.reverse(before).alias("before"),
        F.slice("words", at + F.col("gram"), F.col("reach")).alias("after"),
    ).groupBy("hash", "need", "seed_words", "before", "after").agg(F.collect_set("item_id").alias("items"))


def _equal_words(a: Column, b: Column) -> Column:
    """How many first words of `b` are also the first words of `a`."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs == 0, F.size(b)).otherwise(differs - 1).cast("int")


def _hits(places: DataFrame, seeds: DataFrame) -> DataFrame:
    """Extended hits of one block of seeds, and one row without hit for each document."""
    at, gram = F.col("at"), F.size("seed_words")
    left = F.slice("words", F.greatest(at - F.size("before"), F.lit(1)), F.greatest(F.least(F.size("before"), at - 1), F.lit(0)))
    right = F.slice("words", at + gram, F.size("after"))
    hit = (at > 0) & (F.slice("words", at, gram) == F.col("seed_words")) & (F.col("left") + gram + F.col("right") >= F.col("need"))
    return (
        places.join(F.broadcast(seeds), (F.col("place_hash") == F.col("hash")) & (at > 0), "left")
        .where("at = 0 or hash is not null")
        .withColumn("left", _equal_words(F.reverse(left), F.col("before")))
        .withColumn("right", _equal_words(right, F.col("after")))
        .select("doc_id", F.size("words").alias("n_words"), F.when(hit, F.col("items")).alias("items"),
                F.when(hit, F.struct((at - F.col("left")).alias("start"), (at + gram + F.col("right")).alias("end"))).alias("hit"))
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, items) for each document.

    `n_hit` counts the document's words inside any occurrence of a benchmark window;
    `items` are the ids of the items with such windows (a null id names none). Words
    are runs of letters and digits, A-Z lower-cased; all characters beyond ASCII are
    letters. Null texts have no words. Rows that share a doc_id (null included) give
    one row: the union of their hits, and the words of the longest.
    """
    seeds = save_shared(benchmark_seeds(benchmark, window_words), "benchmark-seeds")
    text_bytes = lambda words: F.octet_length(F.array_join(words, " "))
    size, shortest = seeds.agg(
        F.sum(200 + text_bytes("seed_words") + text_bytes("before") + text_bytes("after") + 8 * F.size("items")),
        F.min(F.size("seed_words"))).first()
    blocks = 1 + (size or 0) // BROADCAST_BYTES
    words = F.col("words")
    kinds = [_winnowed(words, window_words)]
    if shortest == 1:
        kinds.append(_each_word(words))
    # Every document has seed 0 besides, which brings its number of words.
    texts = docs.select("doc_id", word_list(F.col("text")).alias("words"))
    # Exploding a plain column keeps hits and join in one compiled stage, which doesn't copy the words for each seed.
    # The list is never empty; the outer form only stops Spark from filtering by it, which would compute it twice.
    texts = texts.select("doc_id", "words", F.concat(F.array(F.lit(0).cast("long")), *kinds).alias("places"))
    places = texts.select("doc_id", "words", F.explode_outer("places").alias("place"))
    places = places.select("doc_id", "words", F.shiftright("place", 32).alias("place_hash"),
                           F.col("place").bitwiseAND(0xFFFFFFFF).cast("int").alias("at"))
    hits = [_hits(places, seeds.where(F.pmod(F.xxhash64("hash", "before", "after"), F.lit(blocks)) == b)) for b in range(blocks)]
    found = functools.reduce(DataFrame.unionByName, hits).groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.collect_set("hit")).alias("hits"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).alias("until"), F.lit(0).cast("long").alias("n")),
        lambda so_far, hit: F.struct(
            F.greatest(so_far.until, hit.end).alias("until"),
            (so_far.n + F.greatest(hit.end - F.greatest(hit.start, so_far.until), F.lit(0))).alias("n")),
        lambda so_far: so_far.n)
    return found.select("doc_id", "n_words", covered.alias("n_hit"), "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """`docs` without the rows whose text holds a benchmark window.

    Texts are told apart by their digests, so ids may be missing or shared.
    """
    rows = docs.select(F.sha2("text", 256).alias("digest"), F.struct("*").alias("row"))
    texts = rows.select(F.col("digest").alias("doc_id"), "row.text")
    bad = find_contamination(texts, benchmark, window_words).where("n_hit > 0").select(F.col("doc_id").alias("bad"))
    return rows.join(bad, F.col("digest") == F.col("bad"), "left_anti").select("row.*")


def run_benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words hit by benchmark windows, and a digest of the items concerned."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
