"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one BPE encoding, so it has exactly one
valid last token. `PrefixTokens` stores this token for each prefix. The next byte's
token is the one that ends there and may follow the token stored at its start; two
tokens may follow each other if BPE encodes their joined bytes as just these two.
Reading the table backwards gives the encoding. Appending bytes only adds entries,
and after an edit entries are computed anew only until they agree with the old ones.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.sources.tables import read_table

#: Splits a text into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Token pairs, and bytes of pieces, that a worker remembers before it starts afresh.
REMEMBERED_PAIRS, REMEMBERED_BYTES = 600_000, 160 << 20
#: What a remembered piece takes besides its own bytes and those of its ids.
_PIECE_OVERHEAD = 180


class Vocabulary(dict):
    """Token ids by bytes; knows which tokens may follow each other."""

    def __init__(self, ranks_file: bytes) -> None:
        super().__init__((base64.b64decode(token), int(rank)) for token, rank in map(bytes.split, ranks_file.splitlines()))
        self.tokens = {rank: token for token, rank in self.items()}
        self.longest = max(map(len, self))
        #: All beginnings of tokens: the token's id, or -1 where a token only begins so.
        self.starting = {token[:i]: -1 for token in self for i in range(1, len(token))} | self
        self.pairs: dict[tuple[int | None, int], bool] = {}
        self.edges: dict[int, tuple[list, list]] = {}

    def merge(self, data: bytes, until: int = 1) -> list[bytes]:
        """Plain BPE: join the neighbours that make the lowest-ranked token, again and again, while over `until` parts are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > until:
            rank, i = min((self.get(a + b, len(self) + len(data)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank not in self.tokens:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def edges_of(self, token: int) -> tuple[list, list]:
        """The parts that stand at the token's left and at its right end while BPE builds it, each with the rank that ends it."""
        if token not in self.edges:
            data = self.tokens[token]
            left = right = [(data, len(self))]
            if len(data) > 1:
                first, *_, last = self.merge(data, 2)
                (_, *left_rest), (_, *right_rest) = self.edges_of(self[first])[0], self.edges_of(self[last])[1]
                left = [*left, (first, token), *left_rest]
                right = [*right, (last, token), *right_rest]
            self.edges[token] = left, right
        return self.edges[token]

    def may_end(self, before: int | None, token: int) -> bool:
        """Whether `token` can be the last token of an encoding, after `before` if there is one.

        It can't if BPE would rather join parts of the two tokens across their border:
        parts that stand there at the same time and have a lower rank together than
        what each of them goes into.
        """
        known = self.pairs.get((before, token))
        if known is None:
            if before is None:
                known = len(self.merge(self.tokens[token])) == 1
            else:
                known = self.may_end(None, token) and not self._joined(self.edges_of(before)[1], self.edges_of(token)[0])
            if len(self.pairs) >= REMEMBERED_PAIRS:
                self.pairs.clear()
            self.pairs[before, token] = known
        return known

    def _joined(self, right_edges: list, left_edges: list) -> bool:
        for a, until_a in right_edges:
            for b, until_b in left_edges:
                rank = self.get(a + b)
                if rank is not None and rank < until_a and rank <= until_b:
                    return True
        return False


class PrefixTokens:
    """A piece of text with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def append(self, data: bytes) -> None:
        self.data += data
        self._extend(len(self.data))

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Put `data` in place of the bytes `start:end`."""
        old, moved = self.last, len(data) - (end - start)
        self.data = self.data[:start] + data + self.data[end:]
        self.last, agree = old[:start], 0
        while len(self.last) < len(self.data):
            at = len(self.last)
            self._extend(at + 1)
            agree = agree + 1 if at >= start + len(data) and self.last[at] == old[at - moved] else 0
            if agree == self.vocabulary.longest:
                self.last += old[at - moved + 1:]

    def _extend(self, until: int) -> None:
        """Find the last tokens of the prefixes up to `until` bytes."""
        vocabulary, last, data = self.vocabulary, self.last, self.data
        starting, known, old = vocabulary.starting.get, vocabulary.pairs.get, len(last)
        last += [None] * (until - old)
        for start in range(max(0, old - vocabulary.longest), until):
            before = last[start - 1] if start else None
            for end in range(start + 1, until + 1):
                token = starting(data[start:end])
                if token is None:
                    break
                if token >= 0 and last[end - 1] is None:
                    fits = known((before, token))
                    if fits or fits is None and vocabulary.may_end(before, token):
                        last[end - 1] = token

    def encode(self) -> list[int]:
        ids, end = [], len(self.data)
        while end:
            ids.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[ids[-1]])
        return ids[::-1]


class PieceCache(dict):
    """Token ids of pieces of text, as bytes of 32-bit numbers."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.vocabulary, self.held = vocabulary, 0

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        # A piece that is in the vocabulary is one token, also where merging would not reach it.
        whole = self.vocabulary.get(data)
        ids = [whole] if whole is not None else PrefixTokens(self.vocabulary, data).encode()
        out = np.array(ids, dtype="<i4").tobytes()
        self.held += len(data) + len(out) + _PIECE_OVERHEAD
        if self.held > REMEMBERED_BYTES:
            self.clear()
            self.held = 0
        self[piece] = out
        return out


@functools.lru_cache(maxsize=2)
def _pieces(ranks_file: bytes) -> PieceCache:
    return PieceCache(Vocabulary(ranks_file))


_TOKENS, _DECODED = T.StructField("tokens", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.BinaryType())


def _with_field(schema: T.StructType, field: T.StructField) -> T.StructType:
    return T.StructType([*(f for f in schema if f.name != field.name), field])


def _replaced(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    names = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*(batch[n] for n in names), values], [*names, name])


def _encoded(batches: Iterator[pa.RecordBatch], ranks_file: bytes) -> Iterator[pa.RecordBatch]:
    ids_of, split = _pieces(ranks_file).__getitem__, regex.compile(SPLIT_PATTERN).findall
    for batch in batches:
        for part in _slices(batch):
            ids = [b"".join(map(ids_of, split(text.as_py() or ""))) for text in part["text"]]
            offsets = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            yield _replaced(part, "tokens", pa.ListArray.from_arrays(
                pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))))


def _decoded(batches: Iterator[pa.RecordBatch], ranks_file: bytes) -> Iterator[pa.RecordBatch]:
    bytes_of = _pieces(ranks_file).vocabulary.tokens.__getitem__
    for batch in batches:
        for part in _slices(batch):
            decoded = [b"".join(map(bytes_of, i.values.to_numpy().tolist())) if i.is_valid else b"" for i in part["tokens"]]
            yield _replaced(part, "decoded", pa.array(decoded, pa.binary()))


def _slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for i in range(0, len(batch), rows))


def encode_texts(docs: DataFrame, ranks_file: bytes) -> DataFrame:
    """`docs` with the column `tokens` (list of ids of the whole `text`), which replaces any such column.

    `ranks_file` is the content of a .tiktoken file. Special tokens are ordinary
    text. A null or empty text has no tokens.
    """
    return docs.mapInArrow(lambda batches: _encoded(batches, ranks_file), _with_field(docs.schema, _TOKENS))


def decode_tokens(docs: DataFrame, ranks_file: bytes) -> DataFrame:
    """`docs` with the column `decoded`, the bytes of its `tokens`; a null list has none."""
    return docs.mapInArrow(lambda batches: _decoded(batches, ranks_file), _with_field(docs.schema, _DECODED))


def encode_and_decode(docs: DataFrame, ranks_file: bytes) -> DataFrame:
    """`docs` with `tokens` and `decoded`, in one step whose workers hold the vocabulary once."""
    schema = _with_field(_with_field(docs.schema, _TOKENS), _DECODED)
    return docs.mapInArrow(lambda batches: _decoded(_encoded(batches, ranks_file), ranks_file), schema)


def encode_checked(docs: DataFrame, ranks_file: bytes) -> DataFrame:
    """`encode_texts`, but the job fails if the tokens of a text don't decode to it."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _decoded(_encoded(batches, ranks_file), ranks_file):
            texts = batch["text"].fill_null("").cast(pa.binary())
            if not batch["decoded"].equals(texts):
                raise ValueError("tokens don't decode to their text")
            yield batch.drop_columns(["decoded"])

    return docs.drop("decoded").mapInArrow(check, _with_field(docs.drop("decoded").schema, _TOKENS))


def token_digests(docs: DataFrame, ranks_file: bytes) -> DataFrame:
    """Per document: its number of tokens, and digests of the ids and of the decoded bytes."""
    return encode_and_decode(docs.select("doc_id", "text"), ranks_file).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def read_ranks(folder: str | None = None) -> bytes:
    """The multilingual ranks in `folder`, by default that which TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def run_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the tokens of all documents, and of the texts that they decode to."""
    return token_digests(read_table(spark, tables_dir, "documents"), read_ranks())
