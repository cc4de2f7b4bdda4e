"""Remove every passage of ``DEPTH`` bytes that also starts anywhere else in the corpus.

Suffixes need comparing to a depth of ``DEPTH`` bytes only, and a difference cover makes most of that unnecessary.  Positions
are sampled so that for any two places of equal text some shift of less than ``MODULUS`` bytes leads to two sampled
ones.  So the work goes from few suffixes to more:

1. Name the sampled suffixes by their next bytes, sort the names and compare neighbours.  Only starts shortly before a shared
   name can belong to a repeated passage; all others are settled.
2. Join the remaining starts into pieces that end where the text itself says so, and compare those.  A whole piece found
   again settles all its starts at once, and a single copy of it goes on.
3. Sort the suffixes that remain by their first ``DEPTH`` bytes and compare neighbours.

Names are 64-bit fingerprints, so that equal strings need no ranks; two different strings agree with a chance of about
2^-64.  Texts travel in compressed blocks, and a block sends each name once, so a passage that fills a third of the corpus
costs a few bytes per block.  A bucket of names grows only with the number of blocks: their number follows the corpus.

Texts are UTF-8 bytes.  Null and empty texts have none, and shorter ones than ``DEPTH`` stay whole.  Equal rows are copies
of each other; rows without an id are judged like all others.  A text is handled in one task and takes about 50 bytes of
memory for each of its bytes there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrusguard.session import materialize

DEPTH = 400
# Every number is the difference of two of these modulo 133.
MODULUS = 133
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)
NAME_BYTES = DEPTH - MODULUS + 1
PIECE_STARTS = 128              # average number of starts in a piece
BLOCK_BYTES = 4 << 20           # text in a block; a longer text comes alone
BUCKET_BYTES = 16 << 20         # text whose names one bucket compares

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(400).integers(0, 1 << 64, 256, dtype=np.uint64)
BLOCK = "block bigint, doc_id array<bigint>, size array<bigint>, data binary"
SCREENED = "block bigint, begin array<bigint>, size array<bigint>, data binary, edges binary"
VERDICT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, text string"
REPEATED, FIRST = 1, 2


class Fingerprints:
    """Fingerprints of any stretches of a block's bytes."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, BASE, np.uint64)
        powers[0] = 1
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * np.cumprod(powers)[:-1], out=self.sums[1:])
        powers[1:] = pow(BASE, -1, 1 << 64)
        self.inverse = np.cumprod(powers)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def text_blocks(docs: DataFrame) -> DataFrame:
    """The corpus as rows of many texts each: ids, sizes, and all bytes compressed together."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, squeeze = TaskContext.get().partitionId() << 32, zstandard.ZstdCompressor()
        for batch in batches:
            ids, texts, size = [], [], 0
            for row, (doc_id, text) in enumerate(zip(batch.column(0), batch.column(1)), 1):
                ids.append(doc_id.as_py())
                texts.append((text.as_py() or "").encode())
                size += len(texts[-1])
                if size >= BLOCK_BYTES or row == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number]), pa.array([ids], pa.list_(pa.int64())),
                         pa.array([list(map(len, texts))], pa.list_(pa.int64())),
                         pa.array([squeeze.compress(b"".join(texts))])], names=["block", "doc_id", "size", "data"])
                    number, ids, texts, size = number + 1, [], [], 0

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, BLOCK)


class Block:
    """A row of ``text_blocks`` with its bytes at hand; text k lies between ``ends[k]`` and ``ends[k + 1]``."""

    def __init__(self, row: dict):
        self.row = row
        self.data = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["data"]), np.uint8)
        self.ends = np.append(0, np.cumsum(np.array(row["size"], np.int64)))

    @cached_property
    def prints(self) -> Fingerprints:
        return Fingerprints(self.data)

    def samples(self) -> np.ndarray:
        """The sampled places that have a whole name."""
        sizes = np.diff(self.ends)
        places = (np.arange(sizes.max(initial=0) // MODULUS + 1)[:, None] * MODULUS + np.array(COVER)).ravel()
        counts = np.searchsorted(places, sizes - NAME_BYTES, side="right")
        return np.concatenate([places[:n] + begin for n, begin in zip(counts.tolist(), self.ends.tolist())])

    def names(self, places: np.ndarray) -> np.ndarray:
        return self.prints.of(places, places + NAME_BYTES)

    def pieces(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(suffix names of the starts, first start of each piece as a place in ``starts``, names of the pieces)."""
        suffixes = self.prints.of(starts, starts + DEPTH)
        begins = np.append(True, np.diff(starts) != 1)[:len(starts)] | (suffixes % np.uint64(PIECE_STARTS) == 0)
        first = np.flatnonzero(begins)
        last = np.append(first[1:], len(starts))[:len(first)] - 1
        return suffixes, first, self.prints.of(starts[first], starts[last] + DEPTH)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield Block(batch.slice(k, 1).to_pylist()[0])


def shared_names(blocks: DataFrame, names_of: Callable[[Block], np.ndarray], bits: int, short: bool = False) -> DataFrame:
    """(block, flags): a byte for each distinct name of a block, in order: whether another block has it too, and whether this
    block is the first that does.

    Names are sorted in 2^bits buckets by their leading bits.  ``short`` names keep 32 more bits: enough where a chance match
    only costs a later comparison."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            names = distinct(names_of(block), bits, short)[0]
            cuts = np.searchsorted(names >> np.uint64(32 if short else 64 - bits), np.arange(1, 1 << bits, dtype=np.uint64))
            parts = np.split(names.astype(np.uint32) if short else names, cuts)
            filled = [k for k, part in enumerate(parts) if len(part)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(filled, pa.int64()), pa.array([block.row["block"]] * len(filled), pa.int64()),
                 pa.array([parts[k].tobytes() for k in filled], pa.binary())], names=["bucket", "block", "names"])

    def compare(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("block")
        parts = [np.frombuffer(part.as_py(), np.uint32 if short else np.uint64) for part in bucket["names"]]
        names = np.concatenate(parts)
        order = np.argsort(names, kind="stable")
        names = names[order]
        equal = names[1:] == names[:-1]
        flags = np.zeros(len(names), np.uint8)
        flags[order] = REPEATED * (np.append(False, equal) | np.append(equal, False)) + FIRST * ~np.append(False, equal)
        cut = np.split(flags, np.cumsum([len(part) for part in parts])[:-1])
        return pa.table({"bucket": bucket["bucket"], "block": bucket["block"],
                         "flags": pa.array([part.tobytes() for part in cut], pa.binary())})

    compared = (blocks.mapInArrow(send, "bucket bigint, block bigint, names binary").groupBy("bucket")
                .applyInArrow(compare, "bucket bigint, block bigint, flags binary"))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("bucket", "flags"))), lambda part: part["flags"])
    return compared.groupBy("block").agg(in_order.alias("flags"))


def distinct(names: np.ndarray, bits: int, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct names in order, where each first stands, which one each name is, and how often each occurs."""
    return np.unique(names >> np.uint64(32 - bits) if short else names,
                     return_index=True, return_inverse=True, return_counts=True)


def _flags(parts: list[bytes] | None) -> np.ndarray:
    return np.frombuffer(b"".join(parts or []), np.uint8)


def _covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in one of the given stretches."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps)[:size] > 0


def candidate_starts(block: Block, flags: np.ndarray, bits: int) -> np.ndarray:
    """The starts of whole passages less than ``MODULUS`` bytes before a shared name, in the same text."""
    places = block.samples()
    _, _, which, counts = distinct(block.names(places), bits, short=True)
    shared = places[(counts[which] > 1) | (flags[which] & REPEATED > 0)]
    text = np.searchsorted(block.ends, shared, side="right") - 1
    begins = np.maximum(shared - MODULUS + 1, block.ends[text])
    ends = np.minimum(shared + 1, block.ends[text + 1] - DEPTH + 1)
    return np.flatnonzero(_covered(len(block.data), begins[begins < ends], ends[begins < ends]))


def repeated_starts(block: Block, starts: np.ndarray, piece_flags: np.ndarray, bits: int,
                    suffix_flags: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(suffix names still to compare, starts known to be repeated)."""
    suffixes, first, pieces = block.pieces(starts)
    _, index, which, counts = distinct(pieces, bits)
    goes_on = np.zeros(len(pieces), bool)
    goes_on[index] = piece_flags & FIRST > 0
    lengths = np.diff(np.append(first, len(starts)))
    repeated = np.repeat((counts[which] > 1) | (piece_flags[which] & REPEATED > 0), lengths)
    open_starts = np.repeat(goes_on, lengths)
    if suffix_flags is not None:
        _, _, which, counts = distinct(suffixes[open_starts], bits)
        repeated[open_starts] |= (counts[which] > 1) | (suffix_flags[which] & REPEATED > 0)
    return suffixes[open_starts], starts[repeated]


def verdicts(block: Block, starts: np.ndarray) -> list[dict]:
    """What is left of each text without the passages at the given starts."""
    gone = _covered(len(block.data), starts, starts + DEPTH)
    rows = []
    for doc_id, begin, end in zip(block.row["doc_id"], block.ends[:-1].tolist(), block.ends[1:].tolist()):
        removed, text = gone[begin:end], block.data[begin:end]
        spans = int(np.count_nonzero(removed[1:] & ~removed[:-1])) + int(removed[:1].sum())
        kept = (text[~removed] if spans else text).tobytes()
        # A passage may begin or end inside a character; what is left of such a character is no text.
        rows.append({"doc_id": doc_id, "n_bytes": end - begin, "n_removed": int(removed.sum()), "n_spans": spans,
                     "kept_sha256": hashlib.sha256(kept).hexdigest(), "text": kept.decode(errors="ignore")})
    return rows


def _edges(starts: np.ndarray) -> bytes:
    """The edges of the stretches that sorted starts form."""
    first = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
    last = np.append(first[1:], len(starts))[:len(first)] - 1
    return np.column_stack([starts[first], starts[last] + 1]).astype(np.int64).tobytes()


def _starts(row: dict) -> np.ndarray:
    """Starts from the edges of their stretches."""
    edges = np.frombuffer(row["edges"], np.int64)
    return np.flatnonzero(_covered(sum(row["size"]), edges[::2], edges[1::2]))


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, text) for every row: the bytes removed, the stretches they form, a
    fingerprint of the bytes that are left, and these as text."""
    blocks = materialize(text_blocks(docs), "text_blocks")
    total = blocks.select(F.sum(F.aggregate("size", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()[0] or 0
    bits = max(3, (total // BUCKET_BYTES).bit_length())

    def answered(table: DataFrame, answers: DataFrame, name: str) -> DataFrame:
        # Both sides grow with the corpus, so neither is broadcast.
        return table.join(answers.withColumnRenamed("flags", name).hint("merge"), "block", "left")

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Only texts with candidate starts go on."""
        squeeze = zstandard.ZstdCompressor()
        for block in _blocks(batches):
            starts = candidate_starts(block, _flags(block.row["names"]), bits)
            going = np.unique(np.searchsorted(block.ends, starts, side="right") - 1)
            keep = np.repeat(np.isin(np.arange(len(block.ends) - 1), going), np.diff(block.ends))
            yield _record(block=block.row["block"], begin=block.ends[going].tolist(),
                          size=[block.row["size"][k] for k in going], data=squeeze.compress(block.data[keep].tobytes()),
                          edges=_edges((np.cumsum(keep) - 1)[starts]))

    def open_suffixes(block: Block) -> np.ndarray:
        return repeated_starts(block, _starts(block.row), _flags(block.row["pieces"]), bits)[0]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The repeated starts, as places in the whole block."""
        for block in _blocks(batches):
            found = repeated_starts(block, _starts(block.row), _flags(block.row["pieces"]), bits,
                                    _flags(block.row["suffixes"]))[1]
            text = np.searchsorted(block.ends, found, side="right") - 1
            moved = np.array(block.row["begin"], np.int64) - block.ends[:-1]
            yield _record(block=block.row["block"], edges=_edges(found + moved[text]))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            yield pa.RecordBatch.from_pylist(verdicts(block, _starts(block.row)), schema=VERDICT_FIELDS)

    names = shared_names(blocks, lambda block: block.names(block.samples()), bits, short=True)
    screened = materialize(answered(blocks, names, "names").mapInArrow(screen, SCREENED), "screened")
    pieces = materialize(shared_names(screened, lambda block: block.pieces(_starts(block.row))[2], bits), "pieces")
    with_pieces = answered(screened, pieces, "pieces")
    suffixes = shared_names(with_pieces, open_suffixes, bits)
    repeated = answered(with_pieces, suffixes, "suffixes").mapInArrow(settle, "block bigint, edges binary")
    return answered(blocks, repeated, "edges").mapInArrow(finish, VERDICT)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The figures of ``without_repeats`` alone."""
    return without_repeats(docs).drop("text")


FIELDS = {"block": pa.int64(), "begin": pa.list_(pa.int64()), "size": pa.list_(pa.int64()), "data": pa.binary(),
          "edges": pa.binary()}
VERDICT_FIELDS = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                            ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("text", pa.string())])


def _record(**values) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values], schema=pa.schema([(name, FIELDS[name]) for name in values]))
