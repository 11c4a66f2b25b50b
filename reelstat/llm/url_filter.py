"""Verdicts on urls by a list of hosts and paths.

A rule names a host and the start of a path. It fits this host and all of its
subdomains, and the longest fitting rule decides. A url's candidates are the ends of
its host with as many labels as some rule's host, each with the starts of its path that
are as long as some rule's path. A blocked
Bloom filter of the listed rules sorts out most candidates without a join; the
possible hits are joined with the list itself, which removes false positives.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.sources.tables import read_table

#: Size of the broadcast filter, whatever the length of the list: 2^20 blocks of 64 bits.
BLOCK_BITS = 20
#: Bits that a rule sets within its block.
BITS_PER_RULE = 4

#: Rules as (rule, verdict); a rule is a host, a slash and the rest of the path.
DEFAULT_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def url_host(url: F.Column) -> F.Column:
    """From after the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: F.Column) -> F.Column:
    """From after the host up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block_and_bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash, and the mask of the bits that it sets there."""
    hashes, mask = hashes.view(np.uint64), np.zeros(len(hashes), dtype=np.uint64)
    for i in range(BITS_PER_RULE):
        mask |= np.uint64(1) << (hashes >> np.uint64(BLOCK_BITS + 6 * i) & np.uint64(63))
    return (hashes & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64), mask


def blocked_bloom_filter(keys: DataFrame) -> np.ndarray:
    """Filter of the column `key` (long); only its blocks in use reach the driver, 2^20 at most."""

    @F.pandas_udf("struct<block: long, mask: long>")
    def places(keys: pd.Series) -> pd.DataFrame:
        block, mask = _block_and_bits(keys.to_numpy())
        return pd.DataFrame({"block": block, "mask": mask.view(np.int64)})

    blocks = keys.select(places("key").alias("p")).groupBy("p.block").agg(F.bit_or("p.mask").alias("mask")).toPandas()
    bits = np.zeros(1 << BLOCK_BITS, dtype=np.uint64)
    bits[blocks["block"].to_numpy(np.int64)] = blocks["mask"].to_numpy(np.int64).view(np.uint64)
    return bits


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of `pages` (page_id, url).

    `rules` has `rule` and `verdict`. Of equally long rules that fit a url, that with
    the longer host decides, and of repeated rules the larger verdict (block over
    allow). Where none fits, `rule` is null and `verdict` is `default`. A url that is
    null or lacks `://` has an empty host, which no rule fits. Rules that are null or
    lack a slash or a host fit nothing.
    """
    spark = pages.sparkSession
    rules = (rules.where(r"rule rlike '(?s)^[^/]+/'").groupBy("rule").agg(F.max("verdict").alias("rule_verdict"))
             .withColumn("key", F.xxhash64("rule")))
    bits = spark.sparkContext.broadcast(blocked_bloom_filter(rules))
    # Hosts and paths of rules are those of urls, so there are few lengths, however long the list.
    distinct = lambda length: F.array(*(F.lit(r[0]) for r in rules.select(length).distinct().collect())).cast("array<int>")
    path_lengths = distinct(F.length(F.regexp_extract("rule", "(?s)/.*", 0)))
    host_labels = distinct(F.size(F.split(F.substring_index("rule", "/", 1), r"\.")))

    @F.pandas_udf("array<int>")
    def possible(keys: pd.Series) -> pd.Series:
        sizes = keys.map(len).to_numpy()
        block, mask = _block_and_bits(np.concatenate([*keys, np.empty(0, np.int64)]).astype(np.int64))
        hits = bits.value[block] & mask == mask
        return pd.Series([np.flatnonzero(h).astype(np.int32) for h in np.split(hits, np.cumsum(sizes)[:-1])])

    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    ends = F.transform(F.filter(host_labels, lambda n: n <= F.size(labels)), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    starts = F.transform(
        F.filter(path_lengths, lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n))
    candidates = F.flatten(F.transform(ends, lambda host: F.transform(starts, lambda path: F.concat(host, path))))
    urls = judged.select("host", "path").where("host != ''").distinct().withColumn("candidates", candidates)
    hits = (
        urls.withColumn("possible", possible(F.transform("candidates", lambda c: F.xxhash64(c))))
        .select("host", "path", F.explode_outer("possible").alias("at"), "candidates")
        .select("host", "path", F.col("candidates")[F.col("at")].alias("rule"))
        .join(rules.drop("key"), "rule")
    )
    best = F.struct(F.length("rule"), F.length(F.substring_index("rule", "/", 1)), "rule_verdict", "rule")
    decided = hits.groupBy("host", "path").agg(F.max(best).alias("best"))
    return judged.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"))


def run_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the urls of all pages by the default rules."""
    rules = spark.createDataFrame(DEFAULT_RULES, "rule string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)
