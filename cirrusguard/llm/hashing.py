"""Vectorised hashing of the words of many texts at once, straight from Arrow string buffers.

Words are runs of bytes other than ASCII blanks; A-Z count as a-z.  All arithmetic wraps modulo 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000   # text handled at once; bounds the memory of the intermediate arrays
BLANKS = b" \t\n\v\f\r"


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _byte_values() -> np.ndarray:
    values = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(BLANKS)] = 0
    return values


BYTE_VALUES = _byte_values()
IN_WORD = BYTE_VALUES != 0
PLACES = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, dtype=np.uint64))


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into chunks of whole texts: (first row, bytes, start of each text in them).

    The starts have one more entry than the chunk has texts.  NULL counts as empty.  A text above the chunk
    size comes alone."""
    column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32 if column.type == pa.string() else np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def _hash_block(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = starts[starts < len(data)]
    begins[firsts] = inside[firsts]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    place = np.arange(at[0], len(data)) - np.repeat(at, np.diff(np.append(at, len(data))))
    values = BYTE_VALUES[data[at[0]:]] * PLACES[place & 0xFFFF]
    return _mix(np.add.reduceat(values, at - at[0])), np.searchsorted(at, starts)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a chunk, and where each text's words start among them (one entry more than texts).

    A very long text is hashed in blocks that end at a blank, so memory stays bounded."""
    if len(data) <= 2 * CHUNK_BYTES:
        return _hash_block(data, starts)
    parts, begin = [], 0
    while begin < len(data):
        end = min(len(data), begin + CHUNK_BYTES)
        while end < len(data):
            ahead = np.flatnonzero(~IN_WORD[data[end:end + CHUNK_BYTES]])
            end = min(len(data), end + (int(ahead[0]) if len(ahead) else CHUNK_BYTES))
            if len(ahead):
                break
        parts.append(_hash_block(data[begin:end], np.zeros(1, np.int64))[0])
        begin = end
    hashes = np.concatenate(parts)
    return hashes, np.array([0, len(hashes)])


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` consecutive words of one text; a shorter text is one shingle, an empty
    text has none."""
    width = min(width, len(words))
    if not width:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total += words[k:len(words) - width + 1 + k] * PLACES[k]
    return _mix(total)
