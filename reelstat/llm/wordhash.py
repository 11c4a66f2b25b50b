"""64-bit hashes of all words of an Arrow batch of texts, computed with numpy.

The texts of a batch lie one after another in one byte buffer, so words are found
and hashed for the whole batch at once instead of one Python string at a time. A
word's hash is a polynomial in its bytes modulo 2^64 with a final mix; it is the
same on every machine and in every run. Long words can be built so that such
polynomials agree, so these few are hashed one by one with XXH3.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Bytes of text hashed at once; a single longer text is hashed alone.
CHUNK_BYTES = 1 << 20
#: Longest word, in bytes, whose hash is a polynomial.
_POLYNOMIAL_BYTES = 64

ASCII_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def separator_table(separators: bytes) -> np.ndarray:
    """True for the bytes that belong to words."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


_BYTE_CODE = mix(np.arange(1, 257, dtype=U64))
_BYTE_CODE_FOLDED = _BYTE_CODE.copy()
_BYTE_CODE_FOLDED[ord("A"):ord("Z") + 1] = _BYTE_CODE[ord("a"):ord("z") + 1]


def powers(base: int, n: int) -> np.ndarray:
    """base^0 ... base^(n-1) modulo 2^64."""
    out = np.full(n, base, dtype=U64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Polynomial:
    """Hashes of slices of a sequence, from one prefix sum over the whole sequence."""

    def __init__(self) -> None:
        self._up = self._down = np.empty(0, dtype=U64)

    def prefix(self, codes: np.ndarray) -> np.ndarray:
        if len(self._up) <= len(codes):
            self._up = powers(_BASE, len(codes) + 1)
            self._down = powers(_INVERSE, len(codes) + 1)
        sums = np.zeros(len(codes) + 1, dtype=U64)
        np.cumsum(codes * self._up[: len(codes)], out=sums[1:])
        return sums

    def slices(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((prefix[ends] - prefix[starts]) * self._down[starts] + (ends - starts).astype(U64))


@dataclass
class WordBatch:
    """Words of the texts `first` ... `first + len(bounds) - 2` of an Arrow array.

    `bounds[i]:bounds[i + 1]` are the words of text i; `starts` and `ends` are their
    byte positions in `data`, and `text_starts` that of each text's first byte. `sums`
    are the prefix sums from which hashes of parts of words follow.
    """

    first: int
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray
    sums: np.ndarray


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (one more than texts) and bytes; a null text has no bytes."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return offsets, np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)


class WordHasher:
    """Finds and hashes words; keeps its power tables between batches."""

    def __init__(self, separators: bytes, fold_case: bool = False) -> None:
        self.in_word, self.fold_case = separator_table(separators), fold_case
        self.codes = _BYTE_CODE_FOLDED if fold_case else _BYTE_CODE
        self.polynomial = Polynomial()

    def batches(self, texts: pa.Array) -> Iterator[WordBatch]:
        if not len(texts):
            return
        offsets, data = text_buffers(texts)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield self._hash(first, offsets[first: last + 1] - offsets[first], data[offsets[first]: offsets[last]])
            first = last

    def _hash(self, first: int, edges: np.ndarray, data: np.ndarray) -> WordBatch:
        inside = np.zeros(len(data) + 1, dtype=bool)
        inside[:-1] = self.in_word[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[edges] |= inside[edges]
        starts = np.flatnonzero(begins)
        stops = ~inside
        stops[1:] &= inside[:-1]
        stops[0] = False
        later = edges[edges > 0]
        stops[later] |= inside[later - 1]
        ends = np.flatnonzero(stops)
        prefix = self.polynomial.prefix(self.codes[data])
        hashes = self.polynomial.slices(prefix, starts, ends)
        for i in np.flatnonzero(ends - starts > _POLYNOMIAL_BYTES):
            word = data[starts[i]: ends[i]].tobytes()
            hashes[i] = xxhash.xxh3_64_intdigest(word.lower() if self.fold_case else word)
        return WordBatch(first, np.searchsorted(starts, edges), starts, ends, hashes, data, edges[:-1], prefix)
