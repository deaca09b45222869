"""Vectorised hashing over the UTF-8 bytes of many texts at once.

Spark hands a task its rows as Arrow batches. A batch's text column already is one run of UTF-8
bytes with offsets, so words, shingles and rolling windows can be hashed with a few numpy passes
over that run, without a Python object per word. ``blocks`` keeps the run short enough that the
8-byte arrays beside it stay small, whatever the length of the batch.

All hashes are 64 bits wide, equal in every process, and spread by ``mix``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The bytes that end a word: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Each byte with A-Z lowered.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = np.uint64(0x9E3779B97F4A7C15)
BLOCK_BYTES, BLOCK_ROWS = 2 << 20, 2000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """BASE to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(max(n, 1), BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)[:n]


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose ``column`` holds about ``limit`` bytes at most (one row at least), and BLOCK_ROWS rows at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes), 0
        while at < batch.num_rows:
            used = ends[at - 1] if at else 0
            to = min(max(at + 1, int(np.searchsorted(ends, used + limit, "right"))), at + BLOCK_ROWS)
            yield batch.slice(at, to - at)
            at = to


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, and where each text starts in it (one more entry ends the last). Null: empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(inside: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes marked ``inside``, and for each text the number of its first run (one more entry ends the last).

    No run crosses from one text to the next, or one of the positions ``cuts``.
    """
    broken = np.zeros(len(inside) + 1, bool)
    broken[offsets] = True
    if cuts is not None:
        broken[cuts] = True
    outside = np.concatenate(([True], ~inside, [True]))
    starts = np.flatnonzero(inside & (broken[:-1] | outside[:-2]))
    ends = np.flatnonzero(inside & (broken[1:] | outside[2:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span, taken eight at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eights = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))
    left = ends - starts
    out = left.astype(np.uint64)
    rows, at = slice(None), starts
    while len(at):
        unused = (np.maximum(8 - left, 0) * 8).astype(np.uint64)
        out[rows] = mix(out[rows] * BASE + ((eights[at] << unused) >> unused))
        more = np.flatnonzero(left > 8)
        rows = more if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, and each text's first run (one more entry ends the last).

    A text with fewer words, but at least one, has one run of all its words.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_first = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(out_first[-1]) + np.repeat(first[:-1] - out_first[:-1], runs)
    left = np.repeat(np.minimum(counts, size), runs)
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        part = words[np.minimum(at + k, max(len(words) - 1, 0))]
        total = total * BASE + np.where(k < left, part, np.uint64(0))
    return mix(total ^ left.astype(np.uint64)), out_first
