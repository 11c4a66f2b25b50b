"""Pairs of nearly equal titles, for finding films that were entered twice.

Titles are compared by their pieces: runs of three characters. Similar titles share most
pieces, so they share one among the few rarest of each. Titles meet only at these. In a
large catalogue even these are common, so titles that meet are first compared by bit maps
of their pieces, and only the few pairs that pass are compared piece by piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.session import checkpoint_root, shuffle_partitions
from reelstat.sources.tables import Tables

PIECE = 3
#: Numbers of 64 bits in a title's map of its pieces.
MAPS = 4
#: A common piece is handled in shares of about so many titles, which are compared with all titles that have it.
SHARE_TITLES = 2048
#: Comparisons made at once.
TOGETHER = 1 << 18


def _pairs_alike(titles: pa.Table, share: int, shares: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of `titles` whose bit maps differ no more than those of similar titles can; the first is of this share."""
    titles = titles.sort_by("number")
    number, size = titles["number"].to_numpy(), titles["size"].to_numpy().astype(np.int64)
    maps = [titles[f"map{k}"].to_numpy().view(np.uint64) for k in range(MAPS)]
    # Each bit that differs stands for at least one piece that only one of the titles has.
    # A similar title has at most 100 / `percent` times as many pieces.
    most = (100 - percent) * (size + size * 100 // percent) // (100 + percent)
    own = np.flatnonzero(number % shares == share)
    step = max(1, TOGETHER // max(1, len(number)))
    for i in range(0, len(own), step):
        a = own[i:i + step]
        later = a[0] + 1
        half = sum(np.bitwise_count(m[a, None] ^ m[later:]) for m in maps[:2])
        row, b = np.nonzero(half <= np.minimum(most[a], 255).astype(np.uint8)[:, None])
        a, b = a[row], b + later
        a, b = a[a < b], b[a < b]
        differing = sum(np.bitwise_count(m[a] ^ m[b]).astype(np.int64) for m in maps)
        alike = (100 + percent) * differing <= (100 - percent) * (size[a] + size[b])
        yield pa.RecordBatch.from_arrays([pa.array(number[a[alike]]), pa.array(number[b[alike]])], ["number_a", "number_b"])


def similar_film_titles(movies: DataFrame, percent: int = 75) -> DataFrame:
    """(title_a, title_b, item_ids_a, item_ids_b, similarity) for titles at least `percent` % alike.

    Titles are lower-cased and their white space is evened out. Similarity is the number
    of pieces in both titles divided by that in either. NULL titles and those
    shorter than a piece are left out.
    """
    even = F.btrim(F.regexp_replace(F.lower("title"), r"[ \t\r\n]+", " "), F.lit(" "))
    pieces = F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.length("title") - (PIECE - 1)), lambda i: F.substring(F.col("title"), i, F.lit(PIECE))))
    checkpoint_root(movies.sparkSession)
    # Numbers follow the order of the titles.
    titles = (
        movies.select("id", even.alias("title")).where(F.length("title") >= PIECE)
        .groupBy("title").agg(F.array_sort(F.collect_set("id")).alias("item_ids"))
        .orderBy("title").withColumn("number", F.monotonically_increasing_id())
        .withColumn("pieces", pieces).checkpoint()
    )

    found = titles.select("number", F.explode("pieces").alias("piece"))
    frequency = found.groupBy("piece").agg(F.count("*").alias("titles"))
    bit = F.pmod(F.xxhash64("piece"), F.lit(64 * MAPS))
    maps = [F.bit_or(F.when(F.floor(bit / 64) == k, F.expr("shiftleft(1L, cast(pmod(xxhash64(piece), 64) as int))")).otherwise(F.lit(0))).alias(f"map{k}")
            for k in range(MAPS)]
    rarest_first = found.join(frequency, "piece").groupBy("number").agg(
        F.array_sort(F.collect_list(F.struct("titles", "piece"))).alias("ranked"), *maps)
    # A similar title has at least `percent` % of these pieces, so it can't lack all of the first ones.
    size = F.size("ranked")
    first = size - F.ceil(size * percent / 100).cast("int") + 1
    keys = rarest_first.select(
        "number", size.alias("size"), *[f"map{k}" for k in range(MAPS)], F.inline(F.slice("ranked", F.lit(1), first)))
    # Few bytes make much work here, so the groups are spread by number, not by size.
    shares = F.floor(F.col("titles") / SHARE_TITLES).cast("int") + 1
    groups = keys.withColumn("shares", shares).withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("titles")
    groups = groups.repartition(shuffle_partitions(movies.sparkSession), "piece", "share", "shares")

    def meet(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pairs_alike(pa.Table.from_batches(batches), key[1].as_py(), key[2].as_py(), percent)

    pairs = groups.groupBy("piece", "share", "shares").applyInArrow(meet, "number_a long, number_b long").distinct()

    for x in "ab":
        pairs = pairs.join(titles.select(*[F.col(c).alias(f"{c}_{x}") for c in titles.columns]), f"number_{x}")
    both = F.size(F.array_intersect("pieces_a", "pieces_b"))
    either = F.size("pieces_a") + F.size("pieces_b") - both
    return pairs.where(100 * both >= percent * either).select(
        "title_a", "title_b", "item_ids_a", "item_ids_b", (both / either).alias("similarity"))


SIMILAR_FILM_TITLES_SQL = r"""
WITH even AS (
    SELECT id, trim(regexp_replace(lower(title), '[ \t\r\n]+', ' ', 'g'), ' ') AS title FROM movies),
titles AS (
    SELECT title, list_sort(list_distinct(list(id))) AS item_ids,
           list_distinct(list_transform(range(1, length(title) - 1), lambda i: substring(title, i, 3))) AS pieces
    FROM even WHERE length(title) >= 3 GROUP BY title),
pairs AS (
    SELECT a.title AS title_a, b.title AS title_b, a.item_ids AS item_ids_a, b.item_ids AS item_ids_b,
           len(list_intersect(a.pieces, b.pieces)) AS n, len(a.pieces) + len(b.pieces) AS total
    FROM titles a JOIN titles b ON a.title < b.title)
SELECT title_a, title_b, item_ids_a, item_ids_b, n / (total - n) AS similarity FROM pairs WHERE 100 * n >= 75 * (total - n)
"""


def run_similar_film_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_film_titles(Tables(spark, tables_dir).movies)
