"""Text quality from supervised subword embeddings.

Every word and every run of two to four characters is hashed to a learned vector. The mean
of a document's vectors goes through a softmax layer; both are trained by stochastic
gradient descent (Joulin et al., "Bag of Tricks for Efficient Text Classification"). As the
output layer is linear, each hashed feature has a fixed weight once training is over, and a
document's score is the mean weight of its features.

The model is fitted on the Spark driver from a bounded sample of labelled documents and
applied to whole texts on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netscope.llm import labelled
from netscope.llm.batches import flat_bytes, ragged, text_slices
from netscope.llm.words import word_hashes, word_spans

BUCKET_BITS = 17
GRAMS = (2, 3, 4)
SAMPLE_DOCUMENTS = 6000
SAMPLE_CHARACTERS = 20_000  # labelled texts beyond this length are not trained on, only scored
THRESHOLD = 0.3
SLICE_BYTES = 1 << 18  # features take many times the memory of their text

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def _feature_groups(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed features of all texts, one kind after the other: the features, the word or character
    at which each begins, and where texts begin and end.

    Besides words and character runs, a word equal to the one before it counts as one more
    feature of its own, the same for all words.
    """
    shift = np.uint32(32 - BUCKET_BITS)
    body, offsets = flat_bytes(texts)
    starts, ends, before = word_spans(body, offsets)
    hashes = word_hashes(body, starts, ends)
    yield (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32), np.arange(len(hashes)), before
    again = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    yield np.zeros(len(again), np.uint32), again, before
    letters = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    first = np.concatenate([[0], np.cumsum(np.add.reduceat(
        np.append((body & 0xC0) != 0x80, False).astype(np.int64), offsets[:-1]) * (np.diff(offsets) > 0))])
    text_end = np.repeat(first[1:], np.diff(first))
    for n in GRAMS:
        h = np.zeros(max(0, len(letters) - n + 1), np.uint32)
        for i in range(n):
            h += letters[i:i + len(h)] * _FACTORS[i]
        h = (h ^ h >> np.uint32(15)) * _FACTORS[n - 1]
        at = np.flatnonzero(np.arange(n, n + len(h)) <= text_end[:len(h)])
        yield h[at] >> shift, at, first


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts, and the n + 1 offsets between texts."""
    groups = list(_feature_groups(texts))
    counts = [np.diff(np.searchsorted(at, edges)) for _, at, edges in groups]
    total = np.concatenate([[0], np.cumsum(sum(counts))])
    out = np.empty(total[-1], np.uint32)
    start = total[:-1].copy()
    for (values, _, _), count in zip(groups, counts):
        out[ragged(start, count)] = values
        start += count
    return out, total


def mean_weights(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The mean weight of each text's features, holding one kind of them at a time."""
    sums, count = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    for values, at, edges in _feature_groups(texts):
        cut = np.searchsorted(at, edges)
        sums += np.diff(np.concatenate([[0.0], np.cumsum(weights[values], dtype=np.float64)])[cut])
        count += np.diff(cut)
    return sums / np.maximum(1, count)


class Classifier:
    """Mean of hashed embeddings and a softmax over two classes."""

    def __init__(self, size: int = 8, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.vectors = rng.uniform(-1 / size, 1 / size, (1 << BUCKET_BITS, size)).astype(np.float32)
        self.layer = np.zeros((2, size), np.float32)
        self.bias = np.zeros(2, np.float32)
        self.rng = rng

    def fit(self, texts: pa.Array, labels: np.ndarray, epochs: int = 6, rate: float = 0.5) -> Classifier:
        """Plain stochastic gradient descent, one document a step, at a falling rate."""
        part = pa.RecordBatch.from_arrays([pa.array(labels), texts], ["label", "text"])
        docs = []
        for piece in text_slices(iter([part]), SLICE_BYTES):
            found, at = features(piece.column(1))
            for a, b, y in zip(at[:-1], at[1:], piece.column(0).to_pylist()):
                rows, counts = np.unique(found[a:b], return_counts=True)
                docs.append((rows, (counts / max(1, b - a)).astype(np.float32), y))
        steps, done = epochs * len(docs), 0
        for _ in range(epochs):
            for i in self.rng.permutation(len(docs)):
                rows, share, label = docs[i]
                step = np.float32(rate * (1 - done / steps))
                done += 1
                mean = share @ self.vectors[rows]
                output = self.layer @ mean + self.bias
                error = np.exp(output - output.max())
                error /= error.sum()
                error[label] -= 1
                back = error @ self.layer
                self.layer -= step * np.outer(error, mean)
                self.bias -= step * np.float32(0.1) * error
                self.vectors[rows] -= step * np.outer(share * len(rows) ** 0.5, back)
        return self

    def weights(self) -> tuple[np.ndarray, float]:
        """What each feature adds to the score of class 1 over class 0, and the constant."""
        return self.vectors @ (self.layer[1] - self.layer[0]), float(self.bias[1] - self.bias[0])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> Classifier | float:
    """Fit on at most ``SAMPLE_DOCUMENTS`` labelled documents (see :func:`labelled.sample`).

    Unless both labels occur there is nothing to tell apart, and the model is the share of label
    1, from 0 to 1; without any labels it is 1, so that every text passes.
    """
    texts, found = labelled.sample(docs, labels, label_col, SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS, id_col, text_col)
    if len(np.unique(found)) < 2:
        return float(found[0]) if len(found) else 1.0
    return Classifier().fit(texts, found)


def score(docs: DataFrame, model: Classifier | float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document as (id, document, score): how likely label 1 is, from 0 to 1.

    ``document`` is the whole row. A null or empty text scores by the share of labels alone;
    with a number for a model every text gets that score. Repeated rows keep a row each, and an
    empty table gives no rows.
    """
    if not isinstance(model, Classifier):
        return docs.select(F.col(id_col).alias("id"), F.struct("*").alias("document"), F.lit(model).alias("score"))
    weights, constant = model.weights()

    @F.arrow_udf("double")
    def likely(text: pa.Array) -> pa.Array:
        parts = text_slices(iter([pa.RecordBatch.from_arrays([text], ["text"])]), SLICE_BYTES)
        mean = np.concatenate([np.empty(0), *(mean_weights(part.column(0), weights) for part in parts)])
        return pa.array(1 / (1 + np.exp(-mean - constant)))

    return docs.select(F.col(id_col).alias("id"), F.struct("*").alias("document"), likely(text_col).alias("score"))
