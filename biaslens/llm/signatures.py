"""One-permutation MinHash signatures with optimal densification, cut into bands."""

from __future__ import annotations

import math
from functools import cache

import numpy as np

from biaslens.llm.words import mix

ROWS_PER_BAND = 8
# Chance that no band brings together two documents whose similarity is just the threshold.
MISS_CHANCE = 1e-4


def band_count(similarity: float, rows: int = ROWS_PER_BAND) -> int:
    """Bands needed so that a pair at ``similarity`` shares one of them, but for MISS_CHANCE."""
    return math.ceil(math.log(MISS_CHANCE) / math.log1p(-min(similarity, 0.999) ** rows))


@cache
def _donors(bins: int) -> np.ndarray:
    """For each bin, the fixed random order in which it looks for a filled bin to copy."""
    rng = np.random.default_rng(20240229)
    order = np.stack([rng.permutation(bins) for _ in range(bins)])
    # A bin that is filled keeps its own value: it is its own first donor.
    own = np.argmax(order == np.arange(bins)[:, None], axis=1)
    order[np.arange(bins), own] = order[:, 0]
    order[:, 0] = np.arange(bins)
    return order


def band_keys(shingle_set: np.ndarray, bands: int, rows: int = ROWS_PER_BAND) -> np.ndarray:
    """One 64-bit key per band of a document's sorted distinct shingle hashes (at least one).

    Each hash belongs to the bin that its leading bits name; a bin's value is its
    smallest hash.  An empty bin copies the first filled one in an order of its own,
    which is the same for every document, so that bins still agree with the
    probability of the sets' similarity.
    """
    bins = bands * rows
    edges = (np.arange(bins, dtype=np.float64) * (2.0**64 / bins)).astype(np.uint64)
    first = np.searchsorted(shingle_set, edges)
    last = np.append(first[1:], len(shingle_set))
    filled = last > first
    values = shingle_set[np.minimum(first, len(shingle_set) - 1)]
    empty = np.flatnonzero(~filled)
    order = _donors(bins)
    for most in (8, bins):
        if len(empty):
            donors = order[empty, :most]
            found = filled[donors]
            donor = donors[np.arange(len(empty)), np.argmax(found, axis=1)]
            ready = found.any(axis=1)
            values[empty[ready]] = values[donor[ready]]
            empty = empty[~ready]
    table = values.reshape(bands, rows)
    keys = np.arange(bands, dtype=np.uint64)
    for j in range(rows):
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + table[:, j])
    return keys
