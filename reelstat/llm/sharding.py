"""Placement of documents on named shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose size is a
prime. The shards take turns, each claiming the next free slot of its order, until
the table is full. So all shards get the same number of slots (give or take one), and
when a shard leaves or joins, few slots change hands. A key's hash names its slot.
The table has a fixed size and is broadcast, so placement is one lookup per row.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.sources.tables import read_table

#: A prime far above the number of shards; shards differ by at most one slot.
TABLE_SIZE = 65537


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot the position in `shards` of the shard that claimed it. `size` must be a prime."""
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("shards must be distinct names, one at least and no more than slots")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    slots = [int.from_bytes(d[:8]) % size for d in digests]
    steps = [int.from_bytes(d[8:16]) % (size - 1) + 1 for d in digests]
    table = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        while table[slots[shard]] >= 0:
            slots[shard] = (slots[shard] + steps[shard]) % size
        table[slots[shard]] = shard
    return table


def assign_shards(rows: DataFrame, key: str | Column, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """`rows` with the columns `slot` and `shard`, which replace any of these names.

    Equal keys go to one shard, so a key should be as fine as an id. Null is a key
    like any other.
    """
    table = json.dumps(fill_table(shards, size))
    lookup = rows.sparkSession.range(1).select(
        F.posexplode(F.from_json(F.lit(table), "array<int>")).alias("table_slot", "table_shard"))
    names = F.from_json(F.lit(json.dumps(shards)), "array<string>")
    lookup = lookup.select("table_slot", names[F.col("table_shard")].alias("table_shard"))
    placed = rows.withColumn("slot", F.pmod(F.xxhash64(key), F.lit(size)).cast("int"))
    placed = placed.select(F.struct(*(c for c in placed.columns if c != "shard")).alias("row"))
    return placed.join(F.broadcast(lookup), F.col("row.slot") == F.col("table_slot"), "left").select(
        "row.*", F.col("table_shard").alias("shard"))


def run_document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard, of 256, of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id")
    return assign_shards(docs, "doc_id", [f"shard-{i:03d}" for i in range(256)])
