"""Vectorised words of many texts at once, for use inside Spark tasks.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return.  Words and word sequences are named by 64-bit
hashes, which are the same in every task, so equal sequences get equal names
without a shared dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = U64(0x9E3779B97F4A7C15)
_BASE_INVERSE = U64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def text_slices(texts: pa.Array | pa.ChunkedArray, max_bytes: int = 1 << 20
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into slices of whole texts, about ``max_bytes`` each.

    Yields (first row, last row + 1, bytes, byte bounds of the rows).  A null
    text counts as empty; a longer text makes a slice of its own.
    """
    row = 0
    chunks = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    for chunk in chunks:
        if not len(chunk):
            continue
        column = chunk.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[
            column.offset:column.offset + len(column) + 1]
        body = column.buffers()[2]
        data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, np.uint8)
        low = 0
        while low < len(column):
            high = int(np.searchsorted(offsets, offsets[low] + max_bytes, side="right")) - 1
            high = min(max(high, low + 1), len(column))
            yield (row + low, row + high, data[offsets[low]:offsets[high]],
                   offsets[low:high + 1] - offsets[low])
            low = high
        row += len(column)


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and each text's range of word positions."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def word_names(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit name for each word, by its bytes alone."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _power("up", _BASE, len(data)), out=total[1:])
    body = (total[ends] - total[starts]) * _power("down", _BASE_INVERSE, len(data) + 1)[starts]
    return mix(body + (ends - starts).astype(np.uint64))


def sequence_names(names: np.ndarray, length: int) -> np.ndarray:
    """Names of all sequences of ``length`` consecutive entries of ``names``."""
    count = len(names) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = names[:count].copy()
    for k in range(1, length):
        total *= _BASE
        total += names[k:k + count]
    return mix(total)


def column_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word names of a whole column and each row's range of word positions.

    ``lower`` folds A-Z to a-z first.
    """
    names, counts = [], [np.zeros(1, np.int64)]
    for _, _, data, bounds in text_slices(texts):
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        starts, ends, ranges = word_spans(data, bounds)
        names.append(word_names(data, starts, ends))
        counts.append(np.diff(ranges))
    return (np.concatenate(names) if names else np.zeros(0, np.uint64),
            np.cumsum(np.concatenate(counts)))
