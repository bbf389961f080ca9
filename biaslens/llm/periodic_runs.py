"""Periodic runs of words, found by block convolution.

A run is a stretch of words that repeats itself with a smallest period ``q`` (words
``q`` apart are identical), holds at least ``MIN_PERIODS`` periods and ``MIN_WORDS``
words, and cannot be extended.  Each run contains a whole aligned block of ``B`` words,
``B`` being a power of two near its period, that occurs again one period later.  So at
every scale ``B`` the sum of squared differences between each block and the words that
follow is computed for all distances at once, by a number-theoretic transform and
therefore exactly.  A sum of zero gives a distance, from which the stretch is extended.

The words of many texts are numbered apart from each other and searched as one sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MIN_WORDS = 24
MIN_PERIODS = 3
# The smallest block: a run of 24 words contains it whole, followed by its next occurrence.
MIN_BLOCK = 8

# The field of the transform: PRIME - 1 is a multiple of 2**27, and ROOT generates the field.
PRIME = 2013265921
ROOT = 31
# Values transformed at once, and words searched at once (a longer text is searched by itself).
TRANSFORM_VALUES = 1 << 20
CHUNK_WORDS = 1 << 19

_RUN = "struct<start:long,length:long,period:long>"


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) in the field; n is a power of two."""
    powers = np.ones(1, dtype=np.uint64)
    while len(powers) < n:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), PRIME)) % np.uint64(PRIME)])
    return powers


def _forward(values: np.ndarray) -> np.ndarray:
    """The transform of each row, its values in bit-reversed order."""
    prime, (rows, size) = np.uint64(PRIME), values.shape
    half = size // 2
    while half:
        turns = _powers(pow(ROOT, (PRIME - 1) // (2 * half), PRIME), half)
        parts = values.reshape(rows, -1, 2, half)
        low, high = parts[:, :, 0], parts[:, :, 1]
        values = np.stack([(low + high) % prime, (low + prime - high) * turns % prime], axis=2)
        half //= 2
    return values.reshape(rows, size)


def _backward(values: np.ndarray) -> np.ndarray:
    """The rows whose transforms, in bit-reversed order, are given."""
    prime, (rows, size) = np.uint64(PRIME), values.shape
    half = 1
    while half < size:
        turns = _powers(pow(ROOT, -((PRIME - 1) // (2 * half)), PRIME), half)
        parts = values.reshape(rows, -1, 2, half)
        low, high = parts[:, :, 0], parts[:, :, 1] * turns % prime
        values = np.stack([(low + high) % prime, (low + prime - high) % prime], axis=2)
        half *= 2
    return values.reshape(rows, size) * np.uint64(pow(size, -1, PRIME)) % prime


def mismatches(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sums of squared differences of each block and its window at offsets 0 .. len(block).

    Both are rows of small numbers; a window is twice as long as a block.  The sums are exact
    if they stay below PRIME.
    """
    width = blocks.shape[1]
    backwards = np.zeros(windows.shape, dtype=np.uint64)
    backwards[:, 0] = blocks[:, 0]
    backwards[:, width + 1 :] = blocks[:, :0:-1]
    products = _backward(_forward(backwards) * _forward(windows) % np.uint64(PRIME))[:, : width + 1]
    squares = np.zeros((len(windows), 2 * width + 1), dtype=np.uint64)
    np.cumsum(windows * windows, axis=1, out=squares[:, 1:])
    total = squares[:, width:] - squares[:, : width + 1] + (blocks * blocks).sum(axis=1, keepdims=True)
    return (total + 2 * (np.uint64(PRIME) - products)) % np.uint64(PRIME)


def _equal_for(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of a and b agree."""
    end, done, step = min(len(a), len(b)), 0, 64
    while done < end:
        differ = np.flatnonzero(a[done : min(done + step, end)] != b[done : min(done + step, end)])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return end


def _next_use(ids: np.ndarray) -> np.ndarray:
    """For each word the distance to its next occurrence; the sequence's length if there is none."""
    order = np.argsort(ids, kind="stable")
    gaps = np.full(len(ids), len(ids), dtype=np.int64)
    again = np.flatnonzero(ids[order[1:]] == ids[order[:-1]])
    gaps[order[again]] = order[again + 1] - order[again]
    return gaps


def find_runs(ids: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs ``(start, end, period)`` in a sequence of word numbers, by start and end.

    ``longest`` is the length of the longest text; no run is longer.
    """
    n = len(ids)
    found: dict[tuple[int, int], int] = {}
    if longest < MIN_WORDS:
        return []
    gaps = _next_use(ids)
    width, first = MIN_BLOCK, 1
    while first * MIN_PERIODS <= longest:
        # Distances first .. first + width.
        n_blocks = n // width
        # A block that occurs again at a distance has no word whose next use is further away.
        near = gaps[: n_blocks * width].reshape(n_blocks, width).max(axis=1) <= first + width
        # The run that a block lies in, if it is known: the one that reaches furthest.
        reach, period = np.zeros(n_blocks, dtype=np.int64), np.ones(n_blocks, dtype=np.int64)
        for (start, end), q in found.items():
            inside = slice(-(-start // width), end // width)
            longer = reach[inside] < end
            reach[inside][longer] = end
            period[inside][longer] = q
        at = np.arange(n_blocks) * width
        known = (period <= width) & (at + first + 2 * width <= reach)
        wanted = np.flatnonzero(near & ~known)
        seeds = _seeds(ids, wanted, width, first)
        if len(seeds):
            block, distance = seeds.T
            old = (at[block] + width + distance <= reach[block]) & (distance % period[block] == 0)
            _extend(ids, at[block[~old]], distance[~old], width, found)
        width, first = (width, width) if first < width else (2 * width, 2 * width)
    return sorted((start, end, q) for (start, end), q in found.items())


def _seeds(ids: np.ndarray, wanted: np.ndarray, width: int, first: int) -> np.ndarray:
    """Pairs of a block and a distance at which it occurs again without a mismatch, by distance."""
    # Words as small numbers, so that no sum reaches the field's size; words that share one are told apart later.
    letters = min(256, int(((PRIME - 1) // width) ** 0.5))
    scrambled = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    small = np.concatenate([scrambled % np.uint64(letters), np.zeros(first + 2 * width, dtype=np.uint64)])
    found = []
    step = max(1, TRANSFORM_VALUES // (2 * width))
    for low in range(0, len(wanted), step):
        part = wanted[low : low + step]
        starts = part[:, None] * width
        zero = mismatches(small[starts + np.arange(width)], small[starts + first + np.arange(2 * width)]) == 0
        row, offset = np.nonzero(zero)
        distance = offset + first
        fits = part[row] * width + distance + width <= len(ids)
        found.append(np.stack([part[row], distance], axis=1)[fits])
    seeds = np.concatenate(found) if found else np.empty((0, 2), dtype=np.int64)
    return seeds[np.lexsort((seeds[:, 0], seeds[:, 1]))]


def _extend(ids: np.ndarray, starts: np.ndarray, distances: np.ndarray, width: int, found: dict[tuple[int, int], int]) -> None:
    """Extend seeds (by distance and start) to whole stretches and keep those that are runs."""
    last, reached = 0, 0
    for start, distance in zip(starts.tolist(), distances.tolist(), strict=True):
        if distance == last and start < reached:
            continue
        last = distance
        right = start + _equal_for(ids[start:], ids[start + distance :])
        reached = right
        if right < start + width:
            continue
        left = start - _equal_for(ids[:start][::-1], ids[: start + distance][::-1])
        end = right + distance
        if end - left >= max(MIN_WORDS, MIN_PERIODS * distance):
            found[left, end] = min(distance, found.get((left, end), distance))


def _chunks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of UTF-8 texts, for some texts at a time."""
    chunk, size = [], 0
    for text in texts:
        words = (text.as_py() or b"").split()
        if chunk and size + len(words) > CHUNK_WORDS:
            yield chunk
            chunk, size = [], 0
        chunk.append(words)
        size += len(words)
    if chunk:
        yield chunk


def text_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs ``(start, length, period)`` of each text, by start and period."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    # A text with fewer words than a run needs has none.
    long = [i for i, words in enumerate(texts) if len(words) >= MIN_WORDS]
    if not long:
        return runs
    numbers, starts, ids = count(), [0], []
    for i in long:
        own: dict[bytes, int] = {}
        ids.extend([own[w] if w in own else own.setdefault(w, next(numbers)) for w in texts[i]])
        starts.append(len(ids))
    for start, end, period in find_runs(np.array(ids, dtype=np.int64), max(len(texts[i]) for i in long)):
        text = int(np.searchsorted(starts, start, side="right")) - 1
        runs[long[text]].append((start - starts[text], end - start, period))
    return [sorted(own, key=lambda run: (run[0], run[2])) for own in runs]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words but for those that a run repeats after its first period, joined by blanks."""
    if runs:
        keep = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with the most periods; of equal ones the first, then that of the smaller period."""
    return min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def fields(values: tuple[int, int, int] | None) -> dict[str, int] | None:
        return values and dict(zip(("start", "length", "period"), values, strict=True))

    for batch in batches:
        done = 0
        for texts in _chunks(batch.column(1)):
            runs = text_runs(texts)
            columns = [
                batch.column(0).slice(done, len(texts)),
                pa.array([[fields(r) for r in own] for own in runs], pa.list_(run)),
                pa.array([fields(strongest(own)) for own in runs], run),
                pa.array([collapsed(words, own) for words, own in zip(texts, runs, strict=True)], pa.binary()),
            ]
            done += len(texts)
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "strongest", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find stretches of words that repeat themselves, and the texts without the repeats.

    Reads ``doc_id`` (long) and ``text``; other columns do not matter.  Words are runs of
    characters other than ASCII white space.  Returns a row per document: ``doc_id``; ``runs``,
    each with its ``start`` (word number from 0), ``length`` and ``period`` in words, by start
    and period; the ``strongest`` run, that with most periods (null if there is none); and
    ``collapsed``, the words joined by blanks, each run cut to its first period.  A null text
    counts as empty.
    """
    slim = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").cast("binary").alias("text"))
    found = slim.mapInArrow(_search, f"doc_id long, runs array<{_RUN}>, strongest {_RUN}, collapsed binary")
    return found.withColumn("collapsed", found["collapsed"].cast("string"))
