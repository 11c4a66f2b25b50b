from __future__ import annotations

import base64
import hashlib
import random

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstat.llm.bpe import SPLIT_PATTERN, PieceCache, PrefixTokens, Vocabulary, decode_tokens, encode_checked, encode_texts, read_ranks, run_token_digests
from reelstat.llm.token_counts import count_tokens, read_tokenizer, run_token_counts
from reelstat.sources.tables import read_table

ODD = [None, "", " ", "a", "\n\n  x", "<|endoftext|>", "a<|endoftext|> <|endoftext|>b", "it's I'LL 12345", "é日本語🙂‍🙂", "\x00\x85 z", "ab" * 3000]


@pytest.fixture(scope="module")
def library():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, read_ranks().splitlines())}
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_documents_encode_as_the_library_does(spark, data_root, library):
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").collect()}
    rows = run_token_digests(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r.doc_id])
        digests = [hashlib.sha256(b).hexdigest() for b in (",".join(map(str, ids)).encode(), texts[r.doc_id].encode())]
        assert tuple(r)[1:] == (len(ids), *digests)


def test_round_trip_of_odd_texts(spark, library):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, tokens string")
    for r in decode_tokens(encode_texts(docs, read_ranks()), read_ranks()).collect():
        assert r.tokens == library.encode_ordinary(r.text or "") and bytes(r.decoded).decode() == (r.text or "")
    assert encode_texts(docs.limit(0), read_ranks()).collect() == []
    checked = encode_checked(docs.withColumn("decoded", F.lit(1)), read_ranks())
    assert checked.columns == ["doc_id", "text", "tokens"]
    assert sorted(checked.collect()) == sorted(encode_texts(docs, read_ranks()).collect())


def test_little_memory_changes_nothing(monkeypatch):
    text = " ".join(f"word{i % 70}" for i in range(500))
    pieces = PieceCache(Vocabulary(read_ranks()))
    ids = [pieces[piece] for piece in text.split()]
    monkeypatch.setattr("reelstat.llm.bpe.REMEMBERED_BYTES", 2000)
    small = PieceCache(pieces.vocabulary)
    assert [small[piece] for piece in text.split()] == ids and len(small) < 12


def test_appends_and_edits_give_the_encoding_of_the_whole():
    rng, vocabulary = random.Random(4), Vocabulary(read_ranks())
    table = PrefixTokens(vocabulary)
    for _ in range(60):
        new = "".join(rng.choice(["the", "tion", "é", "x", " ", "aa"]) for _ in range(rng.randrange(8))).encode()
        if rng.random() < 0.5:
            table.append(new)
        else:
            start = rng.randrange(len(table.data) + 1)
            table.replace(start, min(len(table.data), start + rng.randrange(9)), new)
        assert table.last == PrefixTokens(vocabulary, table.data).last
        assert [vocabulary.tokens[i] for i in table.encode()] == vocabulary.merge(table.data)


def test_counts_match_the_library(spark, data_root):
    tokenizer, folder = Tokenizer.from_str(read_tokenizer()), f"{data_root}/sf0.01"
    docs = read_table(spark, folder, "documents")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    odd = spark.createDataFrame([(-i, t) for i, t in enumerate(ODD, 1)], "doc_id long, text string")
    texts |= {-i: t or "" for i, t in enumerate(ODD, 1)}
    rows = run_token_counts(spark, folder).unionByName(count_tokens(odd, read_tokenizer())).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n = len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False))
        assert tuple(r)[1:] == (len(texts[r.doc_id].encode()), n, n > 512)
