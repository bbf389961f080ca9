"""Vectorised word and shingle hashing of Arrow text columns.

A word is a maximal run of bytes other than blank and the control characters 9
to 13; A-Z count as a-z.  Word hashes come from one running polynomial
(Karp-Rabin) sum over the bytes of a chunk, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at once; bounds the memory of a task, whatever the batch size.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False
_POWERS: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for n positions at least."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, CHUNK_BYTES)
        made = []
        for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _POWERS[:] = made
    return _POWERS[0], _POWERS[1]


def _hash_chunk(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts data[offsets[i]:offsets[i+1]], and where each text's words begin."""
    n = len(data)
    if n == 0:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    is_word = _IS_WORD[data]
    edges = offsets[offsets < n]
    before = np.empty(n, dtype=bool)
    before[0] = False
    before[1:] = is_word[:-1]
    before[edges] = False
    starts = np.flatnonzero(is_word & ~before)
    after = np.empty(n, dtype=bool)
    after[-1] = False
    after[:-1] = is_word[1:]
    inner = edges[edges > 0]
    after[inner - 1] = False
    ends = np.flatnonzero(is_word & ~after) + 1
    power, inverse = _powers(n)
    running = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * power[:n], out=running[1:])
    hashes = mix((running[ends] - running[starts]) * inverse[starts])
    return hashes, np.searchsorted(starts, offsets)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a text column; nulls count as empty texts."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return starts.astype(np.int64), raw


def word_hashes(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text of the column, the 64-bit hashes of its words in order."""
    if len(column) == 0:
        return
    offsets, raw = text_buffers(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        base = offsets[first]
        hashes, at = _hash_chunk(raw[base : offsets[last]], offsets[first : last + 1] - base)
        for i in range(last - first):
            yield hashes[at[i] : at[i + 1]]
        first = last


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words in order; a shorter text is one shingle, an empty one none."""
    if len(words) == 0:
        return words
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for j in range(width):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[j : j + len(total)]
    return mix(total)
