"""Removal of passages that already stand earlier in the corpus.

A passage is a window of `min_words` consecutive words. It goes wherever the same
words also start earlier: in a document with a smaller id, or before it in the same
document. The first place keeps them.

Method: seed and extend. Winnowing picks an anchor (the smallest hash of a short
word k-gram) in every window, by the window's words alone, so equal windows meet at
equal anchors. Consecutive windows with the same anchor form a run, and runs are
compared instead of windows:

1. Runs meet at their anchors. A run whose whole text stands earlier is covered.
2. Where one anchor stands in different texts (the edges of a shared passage), only
   a part of the run may match. The windows of these few runs are compared singly,
   which extends a match to its exact first and last word.

Each map task sends one row for all copies of a run that it sees, so a passage that
stands in a third of all documents is a few rows in the shuffle. Where it sees an
anchor in many different texts, it knows that their windows have to be compared singly
and sends only two of them to meet others at the anchor. So an anchor that stands in a
third of all documents gets a few rows from each task, too. Texts are compared
by 64-bit hashes of their anchor and of their words together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.llm.storage import save_shared
from reelstat.llm.wordhash import ASCII_SPACE, U64, WordBatch, WordHasher, mix
from reelstat.sources.tables import read_table

#: Words of an anchor.
ANCHOR_WORDS = 8
#: Different texts around an anchor that a batch of documents sends to it.
_TEXTS_AT_ANCHOR = 2

_RUNS = "anchor long, content long, doc_id long, start int, n int, repeat boolean, unsure boolean"
_WINDOWS = "content long, doc_id long, start int, repeat boolean"


def remove_repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """`docs` without the words of passages that already stand earlier.

    `docs` has `doc_id` (long) and `text`; other columns stay. The result adds
    `n_words` and `n_removed` (replacing columns of these names). What is left of a
    text keeps its own white space. Null texts stay null and have no words; rows
    without id stay as they are. Rows that share an id count as one document: an
    exact repeat of a row is not an earlier copy of itself, and words removed at a
    position in one of them are removed at this position in all.
    """
    if min_words < ANCHOR_WORDS:
        raise ValueError(f"min_words must be at least {ANCHOR_WORDS}")
    out = T.StructType([f for f in docs.schema if f.name not in ("n_words", "n_removed")])
    rows = docs.select(F.col("doc_id").alias("id"), F.struct(*out.names).alias("row"))
    result = T.StructType([*out, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    runs = save_shared(_judged_runs(docs, min_words), "runs")
    covered = runs.where("covered").select("doc_id", "start", "n")
    unsure = runs.where(~F.col("covered")).select("doc_id", "start", "n")
    windows = (
        rows.join(_by_document(unsure), F.col("id") == F.col("doc_id"), "left")
        .select("id", "row", "places")
        .mapInArrow(_unsure_windows(min_words, out.names.index("text")), _WINDOWS)
    )
    earlier = Window.partitionBy("content").orderBy("doc_id", "start")
    again = (
        windows.withColumn("place", F.rank().over(earlier))
        .where("repeat or place > 1")
        .select("doc_id", "start", F.lit(1).alias("n"))
    )
    return (
        rows.join(_by_document(covered.unionByName(again)), F.col("id") == F.col("doc_id"), "left")
        .select("id", "row", "places")
        .mapInArrow(_cut(min_words, out.names.index("text")), result)
    )


def _judged_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Runs that stand earlier (covered) or share their anchor with another text (not)."""
    runs = (
        docs.where("doc_id is not null and text is not null")
        .select("doc_id", "text")
        .mapInArrow(_anchor_runs(min_words), _RUNS)
    )
    by_text = Window.partitionBy("anchor").orderBy("content", "doc_id", "start")
    at_anchor = by_text.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.partitionBy("anchor", "content").orderBy("doc_id", "start")
    return (
        runs.withColumn("mixed", F.col("unsure") | (F.first("content").over(at_anchor) != F.last("content").over(at_anchor)))
        .withColumn("place", F.rank().over(earlier))
        .select("doc_id", "start", "n", (F.col("repeat") | (F.col("place") > 1)).alias("covered"), "mixed")
        .where("covered or mixed")
        .drop("mixed")
    )


def _by_document(places: DataFrame) -> DataFrame:
    return places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("places"))


def _anchor_runs(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ASCII_SPACE)
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            found = [_runs_of(hasher, words, ids, min_words) for words in hasher.batches(batch["text"])]
            if found:
                anchor, content, doc, start, n = (np.concatenate(x) for x in zip(*found))
                order = np.lexsort((start, doc, content, anchor))
                anchor, content, doc, start, n = (x[order] for x in (anchor, content, doc, start, n))
                repeat, new = _repeats(doc, start, anchor, content)
                texts, first = np.cumsum(new), np.searchsorted(anchor, anchor)
                unsure = ~repeat & (texts - texts[first] >= _TEXTS_AT_ANCHOR)
                # These are settled here; a key of their own spreads them over all tasks.
                anchor = np.where(repeat | unsure, mix(doc.astype(U64) ^ mix(start.astype(U64))), anchor)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (anchor.view(np.int64), content.view(np.int64), doc,
                                           start.astype(np.int32), n.astype(np.int32), repeat, unsure)],
                    ["anchor", "content", "doc_id", "start", "n", "repeat", "unsure"])

    return runs


def _repeats(doc: np.ndarray, start: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the rows, sorted by keys, doc and start, repeat a key at a later place."""
    new = np.ones(len(doc), dtype=bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    return (doc != doc[head]) | (start != start[head]), new


def _runs_of(hasher: WordHasher, words: WordBatch, ids: np.ndarray, size: int) -> list[np.ndarray]:
    """Anchor, content, document, first window and number of windows of each run."""
    starts, text = _windows(words, size)
    if not len(starts):
        return [np.empty(0, t) for t in (U64, U64, np.int64, np.int64, np.int64)]
    count = len(words.hashes) - ANCHOR_WORDS + 1
    prefix = hasher.polynomial.prefix(words.hashes)
    at = np.arange(count)
    grams = hasher.polynomial.slices(prefix, at, at + ANCHOR_WORDS)
    # Smallest gram of each window and its position; the first of equal grams wins.
    least, width, span = grams, 1, size - ANCHOR_WORDS + 1
    while width < span:
        step = min(width, span - width)
        later = least[step:] < least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least, width = np.where(later, least[step:], least[:-step]), width + step
    anchors = at[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    return [grams[anchors[first]], hasher.polynomial.slices(prefix, begin, begin + n - 1 + size),
            ids[words.first + text[first]], begin - words.bounds[text[first]], n]


def _windows(words: WordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of each window that lies within one text."""
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    starts = np.flatnonzero(text[: max(0, len(text) - size + 1)] == text[size - 1:])
    return starts, text[starts]


def _marked(places: pa.Array, words: WordBatch, reach: int) -> np.ndarray:
    """Words of the batch that lie in the places of their text; a place is (start, n) and reaches `reach` words on."""
    places = places.slice(words.first, len(words.bounds) - 1)
    change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    flat = places.flatten()
    if len(flat):
        lengths = places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        text = np.repeat(np.arange(len(places)), lengths)
        start = words.bounds[text] + flat.field("start").to_numpy()
        end = np.minimum(start + flat.field("n").to_numpy() + reach, words.bounds[text + 1])
        np.add.at(change, np.minimum(start, end), 1)
        np.add.at(change, end, -1)
    return np.cumsum(change[:-1]) > 0


def _unsure_windows(min_words: int, text_at: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ASCII_SPACE)
        for batch in batches:
            batch = batch.filter(pa.compute.is_valid(batch["places"]))
            ids, found = batch["id"].to_numpy(zero_copy_only=False), []
            for words in hasher.batches(batch["row"].field(text_at)):
                starts, text = _windows(words, min_words)
                chosen = _marked(batch["places"], words, 0)[starts]
                starts, text = starts[chosen], text[chosen]
                prefix = hasher.polynomial.prefix(words.hashes)
                found.append([hasher.polynomial.slices(prefix, starts, starts + min_words),
                              ids[words.first + text], starts - words.bounds[text]])
            if found:
                content, doc, start = (np.concatenate(x) for x in zip(*found))
                order = np.lexsort((start, doc, content))
                content, doc, start = content[order], doc[order], start[order]
                repeat, _ = _repeats(doc, start, content)
                content = np.where(repeat, mix(doc.astype(U64) ^ mix(start.astype(U64))), content)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (content.view(np.int64), doc, start.astype(np.int32), repeat)],
                    ["content", "doc_id", "start", "repeat"])

    return windows


def _cut(min_words: int, text_at: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Take out each marked word with the white space up to the next word."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ASCII_SPACE)
        for batch in batches:
            row = batch["row"]
            texts, n_words, n_removed = [], [], []
            for words in hasher.batches(row.field(text_at)):
                gone = _marked(batch["places"], words, min_words - 1)
                edges = np.append(words.text_starts, len(words.data))
                text = np.repeat(np.arange(len(edges) - 1), np.diff(words.bounds))
                until = np.minimum(np.append(words.starts[1:], len(words.data)), edges[text + 1])
                change = np.zeros(len(words.data) + 1, dtype=np.int8)
                np.add.at(change, words.starts[gone], 1)
                np.add.at(change, until[gone], -1)
                keep = np.cumsum(change[:-1], dtype=np.int8) == 0
                offsets = np.concatenate([[0], np.cumsum(keep)])[edges]
                texts.append(pa.LargeStringArray.from_buffers(
                    len(edges) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[keep])))
                n_words.append(np.diff(words.bounds))
                n_removed.append(np.diff(np.concatenate([[0], np.cumsum(gone)])[words.bounds]))
            if texts:
                columns = row.flatten()
                kept = pa.concat_arrays(texts).cast(columns[text_at].type)
                columns[text_at] = pa.compute.if_else(columns[text_at].is_valid(), kept, None)
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(np.concatenate(n_words)), pa.array(np.concatenate(n_removed))],
                    [*(f.name for f in row.type), "n_words", "n_removed"])

    return cut


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those removed, and a digest of the kept words joined by one space."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    space = "[\\x20\\x09-\\x0D]+"
    kept = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r")), space, " ")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
