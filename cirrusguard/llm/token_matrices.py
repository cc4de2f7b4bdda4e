"""Write tokenised documents as packed id matrices, ready to be fed to training.

Each row of a matrix is a sequence of fixed length.  Documents go into rows by best-fit decreasing: longest first, each
into the open row with the least room that still takes it.  A segment tree over the possible amounts of room answers
that search in a few steps.  Documents above the row length are split without loss into full rows and a rest.

Packing happens inside blocks of bounded size while a task streams its input, so there is no shuffle, a lost task
repeats only its own part, and memory doesn't depend on the size of the corpus.

Per matrix: ``ids`` (row-major, little-endian unsigned 16-bit numbers; 32-bit for larger vocabularies), ``n_rows``,
``cu_seqlens`` (cumulative segment lengths over the whole matrix, from 0), ``position_resets`` (where positions start
again at 0), and ``doc_ids`` and ``doc_starts`` (which document a segment belongs to and its first token there).
Unused room at the end of a row is a segment of its own with doc id NULL.  Null and empty texts are their closing id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrusguard.llm import tokens

SCHEMA = ("matrix string, n_rows int, ids binary, cu_seqlens array<int>, position_resets array<int>, "
          "doc_ids array<bigint>, doc_starts array<bigint>")
BLOCK_TOKENS = 4_000_000       # tokens packed together; larger blocks waste less room and take more memory
MATRIX_ROWS = 256


class RoomTree:
    """Which amounts of room from 0 to ``capacity`` any open row has, as a segment tree of counts."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (row, room) of a row with the least room of at least ``length``."""
        node = length + self.leaves
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):   # climb until the right neighbour has rows
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.counts[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return self.rows[room].pop(), room


def best_fit_rows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Which items (by index) go into each row; every length is at most the capacity."""
    tree, rows = RoomTree(capacity), []
    for item in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        row, room = tree.take(lengths[item]) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        if room > lengths[item]:
            tree.add(room - lengths[item], row)
    return rows


def _matrices(segments: list[tuple[int, int, np.ndarray]], capacity: int, kind: str, name: str) -> Iterator[tuple]:
    """Pack segments (doc id, first token, ids) and cut the rows into matrices."""
    rows = best_fit_rows([len(ids) for _, _, ids in segments], capacity)
    for begin in range(0, len(rows), MATRIX_ROWS):
        part = rows[begin:begin + MATRIX_ROWS]
        matrix, ends, doc_ids, doc_starts = np.zeros((len(part), capacity), kind), [0], [], []
        for k, row in enumerate(part):
            at = 0
            for doc_id, start, ids in (segments[item] for item in row):
                matrix[k, at:at + len(ids)] = ids
                at += len(ids)
                ends.append(k * capacity + at)
                doc_ids.append(doc_id)
                doc_starts.append(start)
            if at < capacity:
                ends.append((k + 1) * capacity)
                doc_ids.append(None)
                doc_starts.append(None)
        yield f"{name}-{begin // MATRIX_ROWS}", len(part), matrix.tobytes(), ends, ends[:-1], doc_ids, doc_starts


def packed_matrices(docs: DataFrame, row_length: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """The packed id matrices of all documents; write them with ``.write.parquet(path)``.

    ``matrix`` names a matrix by partition, block and place, so that a repeated task makes the same names."""
    definition = tokens.read_tokenizer(tokenizer or tokens.default_tokenizer())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoding = tokens.build_encoding(definition)
        kind = "<u2" if encoding.max_token_value < 1 << 16 else "<u4"
        partition, block = TaskContext.get().partitionId(), 0
        segments: list[tuple[int, int, np.ndarray]] = []
        size = 0

        def flushed() -> Iterator[pa.RecordBatch]:
            for row in _matrices(segments, row_length, kind, f"{partition}-{block}"):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([value], type_) for value, type_ in zip(row, (
                        pa.string(), pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()),
                        pa.list_(pa.int64()), pa.list_(pa.int64())))],
                    names=["matrix", "n_rows", "ids", "cu_seqlens", "position_resets", "doc_ids", "doc_starts"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokens.document_ids(encoding, text.as_py()).astype(kind)
                segments += [(doc_id, at, ids[at:at + row_length]) for at in range(0, len(ids), row_length)]
                size += len(ids)
                if size >= BLOCK_TOKENS:
                    yield from flushed()
                    segments, size, block = [], 0, block + 1
        yield from flushed()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, SCHEMA)


def read_documents(ids: bytes, cu_seqlens: list[int], doc_ids: list[int | None], doc_starts: list[int | None],
                   kind: str = "<u2") -> Iterator[tuple[int, int, np.ndarray]]:
    """The segments of one matrix: (doc id, first token, ids)."""
    flat = np.frombuffer(ids, kind)
    for doc_id, start, begin, end in zip(doc_ids, doc_starts, cu_seqlens, cu_seqlens[1:]):
        if start is not None:
            yield doc_id, start, flat[begin:end]
