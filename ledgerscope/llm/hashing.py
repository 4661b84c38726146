"""Vectorised hashing of text columns inside Arrow batches.

A batch's texts lie in one UTF-8 buffer. Every byte gets a random 64-bit weight times a power of an odd
base, and the running sum of those products (modulo 2^64) gives the hash of any byte range from two array
reads. Words, shingles and fixed-width windows of millions of bytes are hashed without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_WEIGHTS = np.random.RandomState(20240131).randint(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32
#: Bytes that separate words: the ASCII white space.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Words(NamedTuple):
    """Words of a piece of a batch: the row each belongs to and its 64-bit hash."""

    row: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[:n]


def range_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``range_hash`` takes the hash of any byte range of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_WEIGHTS[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the byte ranges [start, end); equal bytes have equal hashes wherever they stand."""
    return (sums[end] - sums[start]) * _power_table(_INVERSE, len(sums))[start]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array and the offsets of each text in it (null as empty)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a piece take about ``max_bytes`` (a longer text is a piece alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows, start + (1 << 14) - 1)
            yield batch.slice(start, end - start)
            start = end


def words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Hashes of the ASCII-lower-cased words of every text, in order. Words never cross texts."""
    data, bounds = utf8(texts)
    data = ASCII_LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(separators[data], out=inside[:-1])
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    before = np.concatenate(([False], inside[:-1]))
    start = np.flatnonzero(inside & (~before | first))
    end = np.flatnonzero(before & (~inside | first))
    row = np.searchsorted(bounds, start, "right") - 1
    return Words(row, mix(range_hash(range_sums(data), start, end)))


def shingles(found: Words, n: int, n_rows: int) -> Words:
    """Distinct ``n``-word shingles of every row, sorted by row and hash. A row of fewer words, but not
    none, has its whole word sequence as its one shingle."""
    row, h = found
    counts = np.bincount(row, minlength=n_rows)
    value = np.zeros(len(h), np.uint64)
    for k in range(n):
        ahead = h[k:] if k else h
        value[:len(ahead)] += ahead * np.uint64(_POSITION[k])
    last = np.cumsum(counts)[row]
    whole = np.arange(len(h)) + n <= last
    short = np.flatnonzero((counts > 0) & (counts < n))
    parts_row, parts_value = [row[whole]], [value[whole]]
    if len(short):
        first = np.concatenate(([0], np.cumsum(counts)))[short]
        sequence = np.full(len(short), 1, np.uint64) * counts[short].astype(np.uint64)
        for k in range(n - 1):
            has = counts[short] > k
            sequence[has] += h[first[has] + k] * np.uint64(_POSITION[k])
        parts_row.append(short)
        parts_value.append(sequence)
    row, value = np.concatenate(parts_row), mix(np.concatenate(parts_value))
    # Rows take the upper 14 bits (a piece has fewer rows than that), the hash the lower 50.
    keys = np.sort((row.astype(np.uint64) << np.uint64(50)) | (value >> np.uint64(14)))
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    return Words((keys >> np.uint64(50)).astype(np.int64), keys & np.uint64((1 << 50) - 1))


_POSITION = [pow(0xD1342543DE82EF95, k + 1, 1 << 64) for k in range(64)]
