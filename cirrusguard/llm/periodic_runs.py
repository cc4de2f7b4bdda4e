"""Find stretches of text that repeat the same words over and over, and collapse them to one round.

A run is a longest stretch of words in which words ``period`` apart are equal, at least ``MIN_ROUNDS`` rounds and
``MIN_LENGTH`` words long; its period is the smallest possible.  Such a run holds ``MIN_ROUNDS`` places in a row that are
multiples of its period and carry the same word, whatever its start: these grid places are the candidates.  How far each
one really extends is asked of a run-length grammar of the candidates' texts, in both directions.

Words are separated by ASCII blanks.  Null, empty and short texts have no runs.  Rows are judged one by one, so repeated rows
and rows without an id change nothing.  A text is handled in one task, whatever its length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrusguard.llm.recompression import common_extension, compress, mirrored

MIN_ROUNDS, MIN_LENGTH = 4, 6
BATCH_WORDS = 500_000       # words searched at once; a longer text comes alone
QUESTIONS = 1_000_000       # places compared at once

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def grid_candidates(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) of every grid place that carries the same word as the next ``MIN_ROUNDS`` - 1 ones."""
    places, periods = [], []
    for period in range(1, longest // MIN_ROUNDS + 1):
        grid = words[::period]
        same = grid[1:] == grid[:-1]
        if same.any():
            hits = np.flatnonzero(np.logical_and.reduce([same[k:len(same) - MIN_ROUNDS + 2 + k]
                                                         for k in range(MIN_ROUNDS - 1)]))
            places.append(hits * period)
            periods.append(np.full(len(hits), period))
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *places]), np.concatenate([none, *periods])


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """For each sequence of word numbers its runs as rows (start, length, period), by start and then by period."""
    ends = np.cumsum([0] + [len(text) + 1 for text in texts])
    # A number of its own before, between and after the texts keeps all matches inside one text.
    words = np.concatenate([[-1], *(part for k, text in enumerate(texts) for part in (text, [-2 - k]))]).astype(np.int64)
    place, period = grid_candidates(words, max(map(len, texts), default=0))
    # A common word can stand at the same grid places of several texts.
    owner = np.searchsorted(ends, place, side="left") - 1
    in_one_text = place + (MIN_ROUNDS - 1) * period < ends[owner + 1]
    place, period, owner = place[in_one_text], period[in_one_text], owner[in_one_text]
    found = [np.zeros((0, 3), np.int64)]
    if len(place):
        # The grammar needs only the texts that have candidates.
        needed = np.unique(owner)
        keep = np.zeros(len(words), bool)
        keep[0] = True
        for k in needed.tolist():
            keep[ends[k] + 1:ends[k + 1] + 1] = True
        shift = np.cumsum(keep) - 1
        levels = compress(words[keep])
        backwards, size = mirrored(levels), int(keep.sum())
        for part in range(0, len(place), QUESTIONS):
            p, q = place[part:part + QUESTIONS], period[part:part + QUESTIONS]
            i = shift[p]
            after = common_extension(levels, i, i + q)
            before = common_extension(backwards, size - i, size - i - q)
            length = before + q + after
            runs = np.stack([p - before, length, q], axis=1)
            found.append(runs[length >= np.maximum(MIN_LENGTH, MIN_ROUNDS * q)])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]
    runs = runs[first]                                # of equal stretches the smallest period
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    cuts = np.searchsorted(runs[:, 0], ends[1:-1] + 1)
    return [part - [begin + 1, 0, 0] for part, begin in zip(np.split(runs, cuts), ends)]


def kept_words(n_words: int, runs: np.ndarray) -> np.ndarray:
    """Which words stay when each run shrinks to its first round."""
    dropped = np.zeros(n_words + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(dropped)[:-1] == 0


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed) for every row: the runs by start and period, and the words that stay, joined by one
    space."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
            numbers = defaultdict(count().__next__)
            coded = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in texts]
            runs, collapsed = find_runs(coded), []
            for words, of_text in zip(texts, runs):
                if len(of_text):
                    words = [words[k] for k in np.flatnonzero(kept_words(len(words), of_text)).tolist()]
                collapsed.append(b" ".join(words))
            rows = [[dict(zip(("start", "length", "period"), run)) for run in of_text.tolist()] for of_text in runs]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(rows, _RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())],
                names=["doc_id", "runs", "collapsed"])

        for batch in batches:
            ids, texts, n_words = [], [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                texts.append((text.as_py() or "").encode().split())
                n_words += len(texts[-1])
                if n_words >= BATCH_WORDS:
                    yield result(ids, texts)
                    ids, texts, n_words = [], [], 0
            if ids:
                yield result(ids, texts)

    return docs.select(F.col("doc_id").cast("bigint"), F.col(text_col)).mapInArrow(
        search, f"doc_id bigint, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one (of equal ones the first, then the smallest period), and
    fingerprints of all runs and of the collapsed text."""
    longest = F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    top = F.col("_top")
    return collapse_runs(docs).withColumn("_top", F.get(longest, F.lit(0))).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), top["start"].alias("start"),
        (-top["order"]).alias("length"), top["period"].alias("period"),
        F.floor(-1000 * top["order"] / top["period"]).cast("bigint").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
