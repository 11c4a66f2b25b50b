"""Toxic spans and document scores from a linear-chain conditional random field.

Labels mark whole documents. Words and word beginnings that are far more frequent in
toxic than in clean documents label the tokens of toxic documents, and from these
tokens the field learns what toxic words look like and how they follow each other
within a sentence. Forward-backward gives each token its probability of being toxic;
a logistic curve turns the document's offending tokens into its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.wordhash import U64, WordBatch, WordHasher, mix
from reelstat.sources.tables import read_table

#: Bound of the training sample: so many labelled documents of each class.
TRAINING_DOCUMENTS = 2000
PREFIX_BYTES = (4, 5, 6)
#: A feature must be in this share of toxic documents, and so many times as frequent there as in clean ones.
LEAST_SHARE, LEAST_RATIO = 0.01, 10
_BETWEEN_WORDS = bytes(b for b in range(128) if not chr(b).isalnum())
_TABLE_BITS = 20


def _features(words: WordBatch, hasher: WordHasher) -> list[np.ndarray]:
    """For each token the hashes of the word and of its beginnings."""
    out = [words.hashes]
    for n in PREFIX_BYTES:
        ends = np.minimum(words.starts + n, words.ends)
        out.append(hasher.polynomial.slices(words.sums, words.starts, ends) ^ U64(n))
    return out


def _sentences(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """First token and length of each sentence, which ends at a full stop, a mark or a line's end."""
    stops = np.cumsum(np.isin(words.data, np.frombuffer(b".!?\n", dtype=np.uint8)))[words.starts]
    new = np.ones(len(stops), dtype=bool)
    new[1:] = stops[1:] != stops[:-1]
    new[words.bounds[:-1][words.bounds[:-1] < len(stops)]] = True
    starts = np.flatnonzero(new)
    return starts, np.diff(np.append(starts, len(stops)))


def forward_backward(emission: np.ndarray, starts: np.ndarray, lengths: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's probability of tag 1, and the expected number of each pair of neighbouring tags.

    `emission` is the log weight of tag 1 against tag 0, `transition[i, j]` the log
    weight of tag j after tag i. All chains advance together, the longest first.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    weight, t = np.exp(np.clip(emission, -30, 30)), np.exp(transition)
    ahead, pairs = np.empty(len(emission)), np.zeros((2, 2))
    for step, n in enumerate(active):
        at = starts[:n] + step
        if step:
            p = ahead[at - 1]
            one, zero = (p * t[1, 1] + (1 - p) * t[0, 1]) * weight[at], p * t[1, 0] + (1 - p) * t[0, 0]
        else:
            one, zero = weight[at], 1.0
        ahead[at] = one / (one + zero)
    marginal, back = np.zeros(len(emission)), np.full(len(starts), 0.5)
    for step in range(len(active) - 1, -1, -1):
        at, b = starts[: active[step]] + step, back[: active[step]]
        marginal[at] = ahead[at] * b / (ahead[at] * b + (1 - ahead[at]) * (1 - b))
        if step:
            p, one, zero = ahead[at - 1], weight[at] * b, 1 - b
            joint = np.array([[(1 - p) * t[0, 0] * zero, (1 - p) * t[0, 1] * one], [p * t[1, 0] * zero, p * t[1, 1] * one]])
            pairs += (joint / joint.sum(axis=(0, 1))).sum(axis=2)
            from_one, from_zero = t[1, 1] * one + t[1, 0] * zero, t[0, 1] * one + t[0, 0] * zero
            back[: active[step]] = from_one / (from_one + from_zero)
    return marginal, pairs


@dataclass
class ToxicityModel:
    """Sorted feature hashes with their weights, the tags' weights, and the document's logistic curve."""

    keys: np.ndarray = field(default_factory=lambda: np.empty(0, U64))
    weights: np.ndarray = field(default_factory=lambda: np.empty(0))
    bias: float = -6.0
    transition: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    curve: np.ndarray = field(default_factory=lambda: np.array([-3.0, 0.0, 0.0]))

    def __post_init__(self) -> None:
        self.listed = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.listed[self.keys & U64((1 << _TABLE_BITS) - 1)] = True

    def matches(self, features: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens with known features, and the features' positions in `keys`."""
        tokens, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for hashes in features if len(self.keys) else []:
            token = np.flatnonzero(self.listed[hashes & U64((1 << _TABLE_BITS) - 1)])
            at = np.minimum(np.searchsorted(self.keys, hashes[token]), len(self.keys) - 1)
            same = self.keys[at] == hashes[token]
            tokens.append(token[same])
            found.append(at[same])
        return np.concatenate(tokens), np.concatenate(found)

    def marginals(self, words: WordBatch, hasher: WordHasher) -> np.ndarray:
        token, feature = self.matches(_features(words, hasher))
        emission = self.bias + np.bincount(token, self.weights[feature], minlength=len(words.hashes))
        return forward_backward(emission, *_sentences(words), self.transition)[0]

    def evidence(self, words: WordBatch, marginals: np.ndarray) -> np.ndarray:
        """For each text: 1, its largest marginal, and the log of its expected number of offending tokens."""
        text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        most = np.zeros(len(words.bounds) - 1)
        np.maximum.at(most, text, marginals)
        offending = np.bincount(text, np.where(marginals >= 0.5, marginals, 0), minlength=len(most))
        return np.stack([np.ones(len(most)), most, np.log1p(offending)], axis=1)

    def scores(self, words: WordBatch, marginals: np.ndarray) -> np.ndarray:
        """For each text the probability that it is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.evidence(words, marginals) @ self.curve, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit a model on `docs` (doc_id, text) and `labels` (doc_id, toxic 0 or 1).

    The sample holds at most `per_class` labelled documents of each class, those with
    the smallest hash of their id, without near copies of each other. Rows without
    label, id or text teach nothing; a document that is labelled both ways is toxic.
    Without documents of both classes the model knows no toxic words, and scores all
    documents alike.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = known.agg(F.avg("toxic")).first()[0]
    drawn = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
    rows = sample.where("text is not null").select("toxic", "text").toArrow().combine_chunks()
    if not 0 < (share or 0) < 1 or not len(rows):
        return ToxicityModel()
    hasher = WordHasher(_BETWEEN_WORDS, fold_case=True)
    texts, toxic = pa.concat_arrays(rows["text"].chunks), rows["toxic"].to_numpy()
    keep = np.concatenate([_signatures(words) for words in hasher.batches(texts)])
    _, first = np.unique(keep, return_index=True)
    texts, toxic = texts.take(pa.array(first)), toxic[first]
    count = np.array([(toxic == 0).sum(), (toxic == 1).sum()])
    if not count.all():
        return ToxicityModel()
    batches = list(hasher.batches(texts))
    model = ToxicityModel(keys=_telling_features(batches, hasher, toxic, count))
    _fit_field(model, batches, hasher, toxic)
    evidence = np.concatenate([model.evidence(w, model.marginals(w, hasher)) for w in batches])
    weight = np.where(toxic == 1, share / count[1], (1 - share) / count[0]) * len(toxic)
    model.curve = _logistic(evidence, toxic, weight)
    return model


def _signatures(words: WordBatch) -> np.ndarray:
    """Smallest hash of three neighbouring words of each text; near copies mostly share it."""
    grams = mix(words.hashes[:-2] * U64(3) + words.hashes[1:-1] * U64(5) + words.hashes[2:])
    return np.array([grams[a:max(a, b - 2)].min(initial=2**64 - 1 - i) for i, (a, b) in enumerate(zip(words.bounds, words.bounds[1:]))], dtype=U64)


def _telling_features(batches: list[WordBatch], hasher: WordHasher, toxic: np.ndarray, count: np.ndarray) -> np.ndarray:
    found: list[list[np.ndarray]] = [[], []]
    for words in batches:
        features = _features(words, hasher)
        for i, (a, b) in enumerate(zip(words.bounds, words.bounds[1:])):
            found[toxic[words.first + i]].append(np.unique(np.concatenate([f[a:b] for f in features])))
    keys, toxic_docs = np.unique(np.concatenate(found[1]), return_counts=True)
    frequent = toxic_docs >= max(3, LEAST_SHARE * count[1])
    keys, toxic_docs = keys[frequent], toxic_docs[frequent]
    other, clean_docs = np.unique(np.concatenate(found[0]), return_counts=True)
    at = np.minimum(np.searchsorted(other, keys), len(other) - 1)
    clean = np.where(other[at] == keys, clean_docs[at], 0) if len(other) else np.zeros(len(keys))
    return keys[toxic_docs / count[1] >= LEAST_RATIO * (clean + 0.5) / count[0]]


def _fit_field(model: ToxicityModel, batches: list[WordBatch], hasher: WordHasher, toxic: np.ndarray, rounds: int = 60) -> None:
    """Climb the likelihood of the labelled tokens over sentences with such tokens and as many others."""
    data = []
    for words in batches:
        token, feature = model.matches(_features(words, hasher))
        text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        tag = np.zeros(len(text), dtype=np.int64)
        tag[token] = toxic[words.first + text[token]]
        starts, lengths = _sentences(words)
        tagged = np.add.reduceat(tag, starts) > 0 if len(starts) else np.empty(0, bool)
        every = max(1, int((~tagged).sum() // max(1, tagged.sum())))
        chosen = tagged | (np.cumsum(~tagged) % every == 0)
        data.append((tag, starts[chosen], lengths[chosen], token, feature))
    model.weights, size = np.full(len(model.keys), 4.0), len(model.keys)
    step = np.full(size + 5, 0.5)
    last = np.zeros(size + 5)
    for _ in range(rounds):
        gradient = -0.01 * np.concatenate([model.weights, [0.0], model.transition.ravel()])
        for tag, starts, lengths, token, feature in data:
            emission = model.bias + np.bincount(token, model.weights[feature], minlength=len(tag))
            used = np.zeros(len(tag) + 1, dtype=np.int64)
            np.add.at(used, starts, 1)
            np.add.at(used, starts + lengths, -1)
            used = np.cumsum(used[:-1]) > 0
            marginal, pairs = forward_backward(emission, starts, lengths, model.transition)
            error = np.where(used, tag - marginal, 0.0)
            gradient[:size] += np.bincount(feature, error[token], minlength=size)
            gradient[size] += error.sum()
            follows = used.copy()
            follows[starts] = False
            at = np.flatnonzero(follows)
            seen = np.bincount(2 * tag[at - 1] + tag[at], minlength=4)
            gradient[size + 1:] += seen - pairs.ravel()
        # Each weight has a step of its own, which grows while its gradient keeps its sign.
        step = np.clip(np.where(gradient * last > 0, step * 1.2, np.where(gradient * last < 0, step * 0.5, step)), 1e-4, 1.0)
        change, last = np.sign(gradient) * step, gradient
        model.weights = model.weights + change[:size]
        model.bias += change[size]
        model.transition = model.transition + change[size + 1:].reshape(2, 2)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton's method, with a small penalty."""
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.1 * beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta))
        beta = beta + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return beta


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, spans) for each row of `docs` (doc_id, text).

    `spans` are the offending words as (start, end) byte positions in the UTF-8 text.
    A null or empty text has a score too, that of a text without offending words.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(_BETWEEN_WORDS, fold_case=True)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for words in hasher.batches(batch["text"]):
                marginals = model.marginals(words, hasher)
                scores = model.scores(words, marginals)
                bad = np.flatnonzero(marginals >= 0.5)
                offsets = np.searchsorted(bad, words.bounds)
                shift = words.text_starts[np.searchsorted(words.bounds, bad, side="right") - 1]
                spans = pa.StructArray.from_arrays([pa.array(words.starts[bad] - shift), pa.array(words.ends[bad] - shift)], ["start", "end"])
                ids = batch["doc_id"].slice(words.first, len(scores))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(scores), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans).cast(kind)],
                    ["doc_id", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, spans array<struct<start: long, end: long>>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.3) -> DataFrame:
    """`docs` without the rows whose text scores `limit` or more."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(_BETWEEN_WORDS, fold_case=True)
        for batch in batches:
            scores = [model.scores(words, model.marginals(words, hasher)) for words in hasher.batches(batch["text"])]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) < limit))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: F.Column) -> F.Column:
    """The fourth of the documents that is kept from training, to measure the scores."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that never saw the labels of the held-out ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
