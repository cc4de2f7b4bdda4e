"""Score text quality with supervised subword embeddings.

Words, pairs of neighbouring words and the character n-grams inside words are hashed to rows of an embedding table.  A
document is the average of its rows; a softmax over a linear layer gives the probability of good quality.  Table and
layer are learned together by stochastic gradient descent on a bounded sample of labelled documents.

Since the layer is linear, every table row contributes one fixed number to the score.  Scoring needs only those
numbers, so the model that tasks receive is 2 MB, and whole texts are scored from their Arrow buffers.

A null or empty text gets the model's score for a document without features, which is its bias.
Without any label to train on there is no model: scores are null, and the filter keeps all documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrusguard.llm import hashing

TABLE_BITS = 19
DIMENSIONS = 16
CHARACTER_NGRAMS = (2, 3, 4)
TRAINING_ROWS = 6_000        # labelled documents that the model is fitted on, at most
EPOCHS, RATE = 6, 0.5
ACCEPTED = 0.7

# Byte values for character n-grams: letters keep their case, every blank is the same word boundary.
CHARACTERS = hashing._mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
CHARACTERS[list(hashing.BLANKS)] = CHARACTERS[ord(" ")]


class Model(NamedTuple):
    """What each hashed feature adds to the log-odds of good quality, and the log-odds without features."""
    weights: np.ndarray
    bias: float


def _rows(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * np.uint64(0x9FB21C651E98DF25)) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


def chunk_features(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Kinds of features of a chunk of texts: (table row of each feature, where each text's features start).

    A pair of equal neighbouring words is one feature whatever the word is, which exposes stuttering text.  No feature
    reaches into the next text."""
    words, begins = hashing.word_hashes(data, starts)
    yield _rows(words), begins
    follower = np.append(words[1:], np.zeros(min(1, len(words)), np.uint64))
    follower[begins[1:][np.diff(begins) > 0] - 1] = 0
    yield _rows(np.where(words == follower, np.uint64(1), words * np.uint64(3) + follower)), begins
    letters, blank = CHARACTERS[data], ~hashing.IN_WORD[data]
    first = np.zeros(len(data), bool)
    first[starts[starts < len(data)]] = True
    sums, inner = letters.copy(), np.zeros(len(data), bool)
    for width in range(2, max(CHARACTER_NGRAMS) + 1):
        # An n-gram may begin or end with a word boundary but not contain one.
        sums = sums[:-1] + letters[width - 1:] * hashing.PLACES[width]
        inner = inner[:-1] | first[width - 1:] | (blank[width - 2:-1] if width > 2 else False)
        if width in CHARACTER_NGRAMS:
            at = np.flatnonzero(~inner)
            yield _rows(sums[at]), np.searchsorted(at, starts)


def _feature_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    _, data, starts = next(hashing.text_chunks(pa.array([text], pa.string())))
    return np.unique(np.concatenate([rows for rows, _ in chunk_features(data, starts)]), return_counts=True)


def _shares(counts: np.ndarray) -> np.ndarray:
    return (counts / max(1, counts.sum())).astype(np.float32)


def document_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct table rows with their shares among its features."""
    rows, counts = _feature_counts(text)
    return rows, _shares(counts)


class PackedFeatures(Sequence):
    """Features of the training documents, compressed to about a fifth and unpacked one document at a time."""

    def __init__(self, packed: list[bytes], sizes: list[int]):
        self.packed, self.sizes = packed, sizes

    @staticmethod
    def pack(rows: np.ndarray, counts: np.ndarray) -> bytes:
        """Rows in rising order are kept as their differences, which are small."""
        return pa.compress(np.concatenate([np.diff(rows, prepend=0), counts]).astype(np.int32), "zstd", asbytes=True)

    def __len__(self) -> int:
        return len(self.packed)

    def __getitem__(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        values = np.frombuffer(pa.decompress(self.packed[k], 8 * self.sizes[k], "zstd"), np.int32)
        steps, counts = values.reshape(2, -1)
        return np.cumsum(steps), _shares(counts)


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, quality, text) to doc_id, quality and the text's packed features, one document at a time."""
    for batch in batches:
        for k, text in enumerate(batch.column("text")):
            rows, counts = _feature_counts(text.as_py())
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["doc_id", "quality"]).slice(k, 1).columns, pa.array([len(rows)], pa.int32()),
                 pa.array([PackedFeatures.pack(rows, counts)])], names=["doc_id", "quality", "n_rows", "packed"])


def fit(features: Sequence[tuple[np.ndarray, np.ndarray]], good: list[int], seed: int = 7) -> Model:
    """Learn embeddings and the softmax layer, one document at a time in a shuffled order."""
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << TABLE_BITS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    wanted = np.eye(2, dtype=np.float32)[good] if good else np.zeros((0, 2), np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for k in rng.permutation(len(features)):
            rows, shares = features[k]
            average = shares @ table[rows]
            scores = average @ layer + bias
            chances = np.exp(scores - scores.max())
            error = chances / chances.sum() - wanted[k]
            pull = layer @ error
            layer -= rate * np.outer(average, error)
            bias -= rate * 0.1 * error
            # Shares sum to 1 and are small, so rows move by their share relative to the largest one.
            table[rows] -= rate * (shares / max(shares.max(initial=0), 1e-9))[:, None] * pull
    return Model(table @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def chunk_scores(model: Model, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Probability of good quality for each text of a chunk."""
    sums, counts = np.zeros(len(starts) - 1), np.zeros(len(starts) - 1)
    for rows, begins in chunk_features(data, starts):
        totals = np.concatenate([[0.0], np.cumsum(model.weights[rows], dtype=np.float64)])[begins]
        sums += np.diff(totals)
        counts += np.diff(begins)
    return 1 / (1 + np.exp(-(sums / np.maximum(counts, 1) + model.bias)))


def quality_score(spark: SparkSession, model: Model | None) -> Column:
    """The probability of good quality of the whole ``text``; null without a model."""
    if model is None:
        return F.lit(None).cast("double")
    sent = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        fitted = Model(*sent.value)
        parts = [chunk_scores(fitted, data, starts) for _, data, starts in hashing.text_chunks(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return scored(F.col("text"))


def held_out() -> Column:
    """Whether a document is kept from training, to measure accuracy: a fixed quarter, by checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model | None:
    """A model from the labels of documents that are not held out, or None if there are none.

    Of more than ``rows`` labelled documents, those with the smallest hashes of their ids are taken: a repeatable random
    sample.  Of rows with one id the first in text order is taken.  Documents without a label are left out."""
    labelled = labels.where(F.col("quality").isNotNull() & ~held_out()).select("doc_id", "quality")
    sample = (labelled.join(docs.select("doc_id"), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    found = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
             .select(F.col("doc_id").cast("bigint"), F.col("quality").cast("int"), "text")
             .mapInArrow(_featured, "doc_id bigint, quality int, n_rows int, packed binary").toArrow()
             .sort_by([("doc_id", "ascending"), ("quality", "ascending")]))
    features = PackedFeatures(found["packed"].to_pylist(), found["n_rows"].to_pylist())
    return fit(features, found["quality"].to_pylist()) if features else None


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether it was held out from training, its score, and 1 if the score is accepted, else 0."""
    score = quality_score(docs.sparkSession, quality_model(docs, labels))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPTED).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the classifier rejects; all of them if no label can train it.  Columns stay."""
    model = quality_model(docs, labels)
    return docs if model is None else docs.where(quality_score(docs.sparkSession, model) >= ACCEPTED)
