"""Token counts of texts without encoding the words that are tokens themselves.

Which strings of the vocabulary the tokenizer encodes as one token is proved
beforehand, by encoding each of them alone. Texts are split into the tokenizer's
pre-tokens; those proved count one, and only the others are merged.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstat.llm.bpe import SPLIT_PATTERN
from reelstat.sources.tables import read_table

#: Distinct pre-tokens that a worker remembers before it starts afresh.
REMEMBERED = 800_000


class TokenCounter(dict):
    """Tokens of pre-tokens; counts whole texts for one byte-level tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.whole = whole_tokens(self.tokenizer)
        super().__init__(self.whole)
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or "(?!)")
        self.split = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
            self.update(self.whole)
        self[piece] = n = len(self.tokenizer.encode(piece, add_special_tokens=False))
        return n

    def count(self, text: str) -> int:
        """Tokens of a text; a special token's string in it is that one token."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.split(part))) for part in parts)


def whole_tokens(tokenizer: Tokenizer) -> dict[str, int]:
    """1 for each string of the vocabulary that is encoded alone as one token."""
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return {text: 1 for text, e in zip(texts, encoded) if text and len(e) == 1}


@functools.lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> TokenCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    return TokenCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of each row's whole text; a null text is empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_of = _counter(tokenizer_json).count
        for batch in batches:
            counts = np.fromiter((count_of(text.as_py() or "") for text in batch["text"]), np.int64, len(batch))
            sizes = pa.compute.binary_length(batch["text"]).fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes, pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    counts = docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def read_tokenizer(folder: str | None = None) -> str:
    """The byte-level tokenizer in `folder`, by default that which TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and which of them are too long for a context of 512 tokens."""
    return count_tokens(read_table(spark, tables_dir, "documents"), read_tokenizer())
