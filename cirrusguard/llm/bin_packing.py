"""Pack documents into as few fixed-size training sequences as possible by minimum bin slack.

For each sequence a subset-sum search over the lengths still available finds the combination that fills it best; that
combination is then removed.  The search only needs to know how many pieces there are of each length: at most
``capacity`` numbers, however large the corpus.  A combination is used as often as the counts allow at once, so the
plan stays small too.  Tasks then look up each piece's place by its length and its rank among pieces of that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrusguard.functions.ranking import global_row_number
from cirrusguard.llm import tokens
from cirrusguard.session import materialize

RANK_BITS = 44


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths with the largest sum of at most ``room``, as {length: times}.

    Bit s of ``reached`` says that some combination sums to s.  Equal lengths go in by doubling amounts.  Long
    lengths come first, which keeps the short ones for later gaps."""
    reached, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x, n in counts.items() if n and x <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left and not reached >> room:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= (reached << (length * times)) & mask
            left, times = left - times, times * 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, Counter()
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            chosen[length] += times
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths and how many sequences use each, until no piece is left.

    Each sequence holds the longest piece left, so that long pieces don't pile up at the end."""
    left, plan = dict(counts), []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = Counter(fullest(left, capacity - longest))
        chosen[longest] += 1
        left[longest] += 1
        times = min(left[length] // n for length, n in chosen.items())
        plan.append((dict(chosen), times))
        for length, n in chosen.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
    return plan


def _place_table(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Rows (key of length and first rank, first sequence, pieces a sequence, offset), sorted by key."""
    ranks, rows, sequence = Counter(), [], 0
    for chosen, times in plan:
        offset = 0
        for length, n in chosen.items():
            rows.append((length << RANK_BITS | ranks[length], sequence, n, offset))
            ranks[length] += n * times
            offset += length * n
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any others) with ``sequence_id`` and ``offset``.

    ``pieces`` is read twice, so pass a written table.  Ranks are counted in hashed parts of each length: pieces of one
    very common length spread over many tasks."""
    spark = pieces.sparkSession
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    table = _place_table(plan_sequences(counts, capacity))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy(np.int64) << RANK_BITS) | rank.to_numpy(np.int64)
        first, sequence, n, offset = table[np.searchsorted(table[:, 0], key, side="right") - 1].T
        turn, copy = np.divmod(key - first, np.maximum(n, 1))
        return pd.DataFrame({"sequence_id": sequence + turn, "offset": offset + copy * length.to_numpy(np.int64)})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts))
    ranked = global_row_number(pieces, [("_part", part, True)], [F.col("doc_id"), F.col("piece")], "_rank",
                               by=("length",))
    return (ranked.withColumn("_place", place("length", F.col("_rank") - 1))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def token_pieces(docs: DataFrame, capacity: int, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's token ids and the closing id 0, as little-endian unsigned
    32-bit numbers.  Only documents above the capacity are cut: their first piece takes the odd rest, all others
    are full.  A null or empty text is its closing id alone."""
    definition = tokens.read_tokenizer(tokenizer or tokens.default_tokenizer())
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokens.build_encoding(definition)
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part, rows = batch.slice(begin, 256), []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = tokens.document_ids(encoding, text.as_py())
                    starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                    for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                        rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                                 names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """The packed corpus: every piece with its token ids, its sequence and its place there."""
    return pack_pieces(materialize(token_pieces(docs, capacity, tokenizer), "token_pieces"), capacity)


def packing_index(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """The same packing with a checksum in place of the ids: an index of where each piece went."""
    pieces = token_pieces(docs, capacity, tokenizer)
    index = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(materialize(index, "piece_index"), capacity)
