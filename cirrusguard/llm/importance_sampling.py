"""Draw the documents of a corpus that look most like a target text, by importance resampling over hashed n-grams.

Corpus and target are counted in a fixed number of hash buckets.  A bucket's gain is the logarithm of how much more
often the target uses it; a document's weight is the mean gain of its n-grams.  Seeded Gumbel noise on top of the weights
makes "take the highest" a draw without replacement, so the sample varies with the seed but never with the partitioning.

Tasks intern the n-grams of each batch in an open-addressed table, so that each distinct n-gram is hashed into its bucket
once; its occurrences only carry slot numbers.

Null and empty texts have no n-grams and weight 0.  Rows without an id draw their noise from the seed alone.  Repeated rows
count and are drawn one by one.  An empty corpus gives no rows; with an empty target all gains follow from the corpus.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrusguard.functions.ranking import global_row_number
from cirrusguard.session import materialize

BUCKETS = 10_000
SCALE = 1000                # gains, weights and scores are whole thousandths
BATCH_WORDS = 500_000       # words interned at once; a longer text comes alone

# Bytes of words stay, A-Z in lower case; all others become blanks.  Bytes above 127 belong to non-ASCII characters.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b) in string.ascii_letters + string.digits else b if b > 127 else 32
                   for b in range(256))


def text_words(text: str | None) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split() if text else []


def ngrams(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` consecutive words, joined by one space."""
    grams = list(words)
    for n in range(2, longest + 1):
        grams += map(b" ".join, zip(*(words[k:] for k in range(n))))
    return grams


class InternTable:
    """An open-addressed hash table of n-grams: each distinct one gets a slot with its bucket and its count.

    Keys are 64-bit hashes.  Where keys agree the bytes are compared too, so two n-grams never share a slot."""

    def __init__(self, grams: list[bytes], buckets: int):
        size = 1 << max(4, (2 * len(grams)).bit_length())
        keys = np.fromiter(map(xxhash.xxh64_intdigest, grams), np.uint64, len(grams))
        owner = np.full(size, -1)              # the occurrence that claimed each slot
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        waiting = np.arange(len(grams))
        while len(waiting):
            slots = self.slots[waiting]
            free = owner[slots] < 0
            owner[slots[free]] = waiting[free]
            held = owner[slots]
            settled = keys[held] == keys[waiting]
            near = np.flatnonzero(settled)
            settled[near] = np.fromiter(map(eq, map(grams.__getitem__, held[near].tolist()),
                                            map(grams.__getitem__, waiting[near].tolist())), bool, len(near))
            waiting = waiting[~settled]
            self.slots[waiting] = (self.slots[waiting] + 1) & (size - 1)
        self.used = np.flatnonzero(owner >= 0)
        self.bucket = np.zeros(size, np.int64)
        self.bucket[self.used] = [zlib.crc32(grams[k]) % buckets for k in owner[self.used].tolist()]
        self.count = np.bincount(self.slots, minlength=size)


def _word_batches(column: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of each text, in lists of texts with about ``BATCH_WORDS`` words."""
    texts, n_words = [], 0
    for text in column:
        texts.append(text_words(text.as_py()))
        n_words += len(texts[-1])
        if n_words >= BATCH_WORDS:
            yield texts
            texts, n_words = [], 0
    if texts:
        yield texts


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket.  Only these sums leave the tasks."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for words in _word_batches(batch.column(0)):
                table = InternTable([gram for text in words for gram in ngrams(text, longest)], buckets)
                np.add.at(total, table.bucket[table.used], table.count[table.used])
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    counted = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():
        counted[row["bucket"]] = row["n"]
    return counted


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of both smoothed shares, rounded down, for each bucket."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(SCALE * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight) for every row."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, weights = [], [], []
            for words in _word_batches(batch.column(1)):
                grams = [ngrams(text, longest) for text in words]
                table = InternTable([gram for text in grams for gram in text], len(gains))
                sizes = np.array([len(text) for text in grams])
                sums = np.append(0, np.cumsum(gains[table.bucket[table.slots]]))
                ends = np.cumsum(sizes)
                n_words += map(len, words)
                n_features.append(sizes)
                weights.append((sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1))
            if n_words:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(n_words, pa.int64()), pa.array(np.concatenate(n_features)),
                     pa.array(np.concatenate(weights))], names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = BUCKETS,
             min_words: int = 20, seed: int = 2024) -> DataFrame:
    """One row per document: n_features, weight, score, and its rank among the ``percent`` of documents drawn (else null).

    Documents of fewer than ``min_words`` words are scored but never drawn.  Ties go to the smaller id."""
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    draw = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(draw, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-SCALE * F.log(-F.log(uniform))).cast("bigint")
    scored = materialize(document_weights(docs, gains, longest).withColumn("score", F.col("weight") + noise), "scored")
    may_win = F.col("n_words") >= min_words
    n_drawn = scored.where(may_win).count() * percent // 100
    ranked = global_row_number(scored, [("_may_win", may_win, False), ("_score", F.col("score"), False)],
                               [F.col("doc_id").asc_nulls_last()], "_place")
    rank = F.when(may_win & (F.col("_place") <= n_drawn), F.col("_place")).cast("bigint")
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
