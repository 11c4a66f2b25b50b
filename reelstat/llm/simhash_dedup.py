"""Near-duplicate documents by SimHash, compared at the anchors of a covering code.

A fingerprint has 64 bits; a bit is 1 if it is set in over half of the hashes of the
document's word shingles. Documents link if their fingerprints differ in at most
`max_bits` bits, and linked documents form a group.

Method: the 64 bits are cut into so many pieces that two linked fingerprints differ
in at most one bit of some piece. The anchors of a piece are the words of a covering
code: a Hamming code over its first 15 bits, where every value lies within one bit
of exactly one code word, and all values of the other bits. A fingerprint is sent to
the nearest anchor of every value within one bit of its own, about 14 of 131,072
anchors a piece instead of the 22 that flipping bits would take. So two linked
fingerprints always meet, and they are compared there exactly.

Only distinct fingerprints are compared. An anchor with very many of them is cut
into blocks, and each pair of blocks is a task of its own. Each comparison returns a
spanning forest of the links that it finds, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.components import connected_components
from reelstat.llm.storage import save_shared
from reelstat.sources.tables import read_table

#: Fingerprints of one anchor that are compared in one task; more are compared block by block.
BLOCK = 16384
#: Groups up to this size are compared together, vectorised over all of them.
SMALL_GROUP = 64
_CODED_BITS = 15


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint as long) of every row of `docs` (doc_id, text).

    A-Z is lower-cased, words are split at ASCII white space, and a shingle is
    `shingle_words` words joined by one space, repeats included; a text with fewer
    words is one shingle. Hashes are XXH64 with seed 42. Null and empty texts have
    fingerprint 0.
    """
    return docs.select("doc_id", "text").mapInArrow(_fingerprints(shingle_words), "doc_id long, fingerprint long")


def _fingerprints(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(text.as_py() or "", size) for text in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return run


def simhash(text: str, size: int) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    size = min(size, len(words))
    starts, ends = (ends - lengths)[: len(words) - size + 1], ends[size - 1:]
    hash_of = xxhash.xxh64_intdigest
    hashes = np.fromiter((hash_of(line[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist())), "<u8", len(starts))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint as long, component_id) of every row of `docs`.

    `component_id` is the smallest id of all documents that can be reached over
    links; rows without id take part, but name no group. Repeated rows and texts
    without words (fingerprint 0) are linked like any others.
    """
    prints = save_shared(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("print"), "first_id", F.coalesce("component", "fingerprint").alias("component"))
    grouped = save_shared(grouped, "groups")
    least = grouped.groupBy(F.col("component").alias("group")).agg(F.min("first_id").alias("component_id"))
    ids = grouped.join(least, F.col("component") == F.col("group")).select("print", "component_id")
    return prints.join(ids, F.col("fingerprint") == F.col("print")).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each group: that with the smallest id, in all of its columns.

    A row without id is kept only if its whole group has none. Of rows that share the
    smallest id, one is kept.
    """
    # Saved with the rows, a key stays the same however often they are read.
    rows = save_shared(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed-documents")
    groups = near_duplicate_groups(rows.select(F.col("key").alias("doc_id"), "row.text"), shingle_words, max_bits)
    ids = rows.select("key", F.col("row.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")).alias("first")
    kept = groups.join(ids, F.col("doc_id") == F.col("key")).groupBy("component_id").agg(first).select("first.key")
    return rows.join(kept, "key", "left_semi").select("row.*")


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs (a, b) that connect all distinct `fingerprint`s within `max_bits` bits of each other."""
    pieces = max_bits // 2 + 1
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be from 0 to 7")
    at_anchors = save_shared(prints.mapInArrow(_anchors(pieces), "anchor long, fingerprint long"), "anchors")
    crowded = save_shared(
        at_anchors.groupBy(F.col("anchor").alias("crowded")).count().where(F.col("count") > BLOCK)
        .select("crowded", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "crowded")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pairs = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other)))
    return (
        at_anchors.join(crowded, F.col("anchor") == F.col("crowded"), "left")
        .select("anchor", F.explode(pairs).alias("pair"), "fingerprint")
        .repartition("anchor", "pair")
        .sortWithinPartitions("anchor", "pair")
        .mapInArrow(_links(max_bits), "a long, b long")
    )


def _hamming_home() -> np.ndarray:
    """For each 15-bit value the code word within one bit of it."""
    values = np.arange(1 << _CODED_BITS)
    syndrome = np.zeros_like(values)
    for bit in range(_CODED_BITS):
        syndrome ^= np.where(values >> bit & 1, bit + 1, 0)
    return np.where(syndrome > 0, values ^ (1 << np.maximum(syndrome - 1, 0)), values)


def _anchors(pieces: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    edges = [64 * i // pieces for i in range(pieces + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home = _hamming_home()
        for batch in batches:
            prints = batch["fingerprint"].to_numpy()
            for piece, (low, high) in enumerate(zip(edges, edges[1:])):
                # Only the first 32 bits of a wider piece are needed to meet.
                width = min(high - low, 32)
                value = (prints.view(np.uint64) >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1)
                near = value[:, None] ^ np.array([0, *(1 << i for i in range(width))])
                anchor = near & ~0x7FFF | home[near & 0x7FFF]
                anchor.sort(axis=1)
                new = np.ones(anchor.shape, dtype=bool)
                new[:, 1:] = anchor[:, 1:] != anchor[:, :-1]
                row, _ = np.nonzero(new)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[new] + (piece << 32)), pa.array(prints[row])], ["anchor", "fingerprint"])

    return run


def _links(max_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links within each (anchor, pair) group; the rows come sorted by group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[np.ndarray] = [np.empty(0, np.int64)] * 3
        for batch in batches:
            rows = [np.concatenate([old, column.to_numpy()]) for old, column in zip(rest, batch.columns)]
            # The last group may go on in the next batch.
            open_from = int(np.searchsorted(rows[0], rows[0][-1]))
            open_from += int(np.searchsorted(rows[1][open_from:], rows[1][-1]))
            rest = [column[open_from:] for column in rows]
            yield _forest([column[:open_from] for column in rows], max_bits)
        yield _forest(rest, max_bits)

    return run


def _forest(rows: list[np.ndarray], max_bits: int) -> pa.RecordBatch:
    anchor, pair, prints = rows
    new = np.ones(len(prints), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (pair[1:] != pair[:-1])
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(prints)))
    found = []
    group = np.repeat(np.arange(len(sizes)), sizes)
    small = np.flatnonzero(sizes[group] <= SMALL_GROUP)
    group, few = group[small], prints[small].view(np.uint64)
    for shift in range(1, int(sizes[sizes <= SMALL_GROUP].max(initial=0))):
        near = (group[shift:] == group[:-shift]) & (np.bitwise_count(few[shift:] ^ few[:-shift]) <= max_bits)
        found.append((few[shift:][near], few[:-shift][near]))
    for i in np.flatnonzero(sizes > SMALL_GROUP):
        found += _spanning_links(prints[starts[i]: starts[i] + sizes[i]], max_bits)
    a, b = (np.concatenate([x.view(np.int64) for x in side]) for side in zip(*found)) if found else (np.empty(0, np.int64),) * 2
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _near(some: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    # unsigned: bitwise_count takes the absolute value of signed numbers
    return np.bitwise_count(some.view(np.uint64)[:, None] ^ prints.view(np.uint64)) <= max_bits


def _spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected in a large group, one for each member at most."""
    step = 256
    linked = np.concatenate([_near(prints[i:i + step], prints, max_bits).sum(axis=1) > 1 for i in range(0, len(prints), step)])
    left, found = prints[linked], []
    while len(left):
        root, reached, left = left[:1], left[:1], left[1:]
        while len(reached) and len(left):
            near = _near(reached[:step], left, max_bits).any(axis=0)
            reached = np.concatenate([reached[step:], left[near]])
            found.append((left[near], np.repeat(root, near.sum())))
            left = left[~near]
    return found


def run_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint as 16 hex digits and its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
