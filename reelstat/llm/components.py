"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.storage import save_shared


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links`, a table of node pairs (a, b).

    The component is its smallest node. Each round hangs every node's larger
    neighbours, then its smaller ones, on the smallest node that it knows, until
    each component is a star; that takes about log(nodes) rounds. A round is two
    aggregations and joins over at most one link per pair, so a node with very many
    links is pre-aggregated and split like any other skewed join key.
    """
    links = save_shared(_ordered(links), "links")
    state = _fingerprint(links)
    while state[0]:
        links = save_shared(_hang_smaller(_hang_larger(links)), "links")
        before, state = state, _fingerprint(links)
        if state == before:
            break
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _ordered(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
    joined = both.join(least, F.col("a") == F.col("node")).where("b > a")
    return _ordered(joined.select(F.col("b").alias("a"), F.col("least").alias("b")))


def _hang_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    joined = links.join(least, F.col("a") == F.col("node"))
    return _ordered(joined.select(F.explode(F.array(
        F.struct(F.col("a"), F.col("least").alias("b")),
        F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
    )).alias("link")).select("link.*"))
