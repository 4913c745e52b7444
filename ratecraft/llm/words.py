"""Words of Arrow text columns as NumPy arrays: positions and 64-bit hashes, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; one longer text is handled alone and whole.
SLICE_BYTES = 2 << 20

_RANDOM = np.random.default_rng(20)
_BYTE = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]  # A-Z count as a-z
_BASE = 0x9E3779B97F4A7C15
_PLACE = _RANDOM.integers(1, 2**64, 64, dtype=np.uint64) | np.uint64(1)

SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Also splits at ASCII punctuation and control characters; letters outside ASCII stay in words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base's powers and their inverses modulo 2^64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        base, inverse = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        base[0] = inverse[0] = 1
        _powers = np.cumprod(base, dtype=np.uint64), np.cumprod(inverse, dtype=np.uint64)
    return _powers


@dataclass
class Words:
    """Words of several texts; ``first[i]:first[i + 1]`` are those of text ``i``, byte positions count from ``data``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts together, and where each text begins and ends; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return data, at - at[0]


def find_words(column: pa.Array, separators: np.ndarray = SPACE, fold: bool = True) -> Words:
    """Maximal runs of non-separator bytes in every text; ``fold`` hashes A-Z as a-z."""
    data, at = text_bytes(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none.astype(np.uint64), np.zeros(len(at), np.int64))
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edge = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    starts[edge] = inside[1:-1][edge]
    ends[edge - 1] = inside[1:-1][edge - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    power, inverse = _power_table(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _BYTE)[data] * power[: len(data)], out=total[1:])
    return Words(data, start, end, mix((total[end] - total[start]) * inverse[start]), np.searchsorted(start, at))


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` word hashes; of fewer words the whole sequence is the only run."""
    if len(words) < length:
        return mix((words * _PLACE[: len(words)]).sum(keepdims=True) + np.uint64(len(words))) if len(words) else words
    if not length:
        return words[:0]
    total = words[: len(words) - length + 1] * _PLACE[0]
    for i in range(1, length):
        total = total + words[i : len(words) - length + 1 + i] * _PLACE[i]
    return mix(total)


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, so memory follows the slice and not Spark's batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_bytes(batch.column(text))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + limit, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end
