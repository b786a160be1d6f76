"""Whole Arrow batches of text as bytes: word borders and 64-bit word hashes in NumPy.

The functions work on UTF-8 bytes.  White space is the six ASCII characters
space and tab to carriage return, none of which occurs inside a multi-byte
character.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text handled at once; a single longer text is handled alone.
CHUNK_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True
_HEAD = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_FACTOR, _FINISH = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def chunks(batch: pa.RecordBatch, text: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with their text bytes and the offset of each row, about CHUNK_BYTES each."""
    column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield batch.slice(first, last - first), data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; other bytes stay."""
    return _LOWER[data]


def word_borders(data: np.ndarray, offsets: np.ndarray, letters: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each row the index of its first word (one more at the end).

    Words are runs without white space, or with letters=True runs of a-z and
    non-ASCII characters.
    """
    inside = _LETTER[data] if letters else ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | cut[1:-1]
    last[:-1] &= ~inside[1:] | cut[1:-1]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(start, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    values = (values ^ (values >> _SHIFT)) * _FINISH
    return values ^ (values >> _SHIFT)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, eight bytes a step."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    wide = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))
    left = end - start
    hashes = left.astype(np.uint64) * _FACTOR
    rows: np.ndarray | slice = slice(None)
    at = start
    while len(at):
        step = (hashes[rows] ^ (wide[at] & _HEAD[np.minimum(left, 8)])) * _FACTOR
        hashes[rows] = step ^ (step >> _SHIFT)
        more = left > 8
        rows = np.flatnonzero(more) if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return mix(hashes)


def pair_hashes(hashes: np.ndarray) -> np.ndarray:
    """A hash of each word with the next one."""
    return mix(hashes[:-1] * _FACTOR + hashes[1:])


def distinct(values: np.ndarray, last_seen: np.ndarray) -> np.ndarray:
    """The distinct table indexes among values, in linear time; last_seen is scratch space as long as the table."""
    order = np.arange(len(values), dtype=last_seen.dtype)
    last_seen[values] = order
    return values[last_seen[values] == order]
