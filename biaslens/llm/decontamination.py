"""Benchmark passages in documents, by greedy string tiling.

Runs of words that a document shares with a benchmark item seed the search.  The
longest shared run is marked, then the longest of what is left, and so on; the share
of the item's words that are marked is its coverage.  Sentences that a document holds
in another order are marked one by one, so reordered passages are found as well.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biaslens.llm.tables import StepTables
from biaslens.llm.words import shingles, word_hashes

# Words of a seed, and the shortest run that is marked.
SEED_WORDS = 5
COVERAGE = 0.8
# Benchmark words that one pass over the documents looks for; a longer benchmark takes more passes.
BLOCK_WORDS = 2_000_000

_FILTER_BITS = 22
_OVERLAPS = "array<struct<item_id: long, coverage: double, n_tiles: int, start: long>>"
_OVERLAP_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("n_tiles", pa.int32()), ("start", pa.int64())]))


def shared_runs(places: np.ndarray, item_places: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Maximal shared runs (length, place in the text, place in the item) behind seeds found at these places."""
    diagonal = places - item_places
    order = np.lexsort((places, diagonal))
    diagonal, places, item_places = diagonal[order], places[order], item_places[order]
    first = np.flatnonzero(np.append(True, (np.diff(diagonal) != 0) | (np.diff(places) != 1)))
    last = np.append(first[1:], len(places)) - 1
    lengths = places[last] - places[first] + width
    return list(zip(lengths.tolist(), places[first].tolist(), item_places[first].tolist(), strict=True))


def tiles(runs: list[tuple[int, int, int]], least: int) -> list[tuple[int, int, int]]:
    """Mark the longest run that overlaps no marked one, until those left are shorter than ``least``."""
    queue = [(-n, at, item) for n, at, item in runs]
    heapq.heapify(queue)
    text_marks: set[int] = set()
    item_marks: set[int] = set()
    marked = []
    while queue:
        length, at, item = heapq.heappop(queue)
        free = [at + i not in text_marks and item + i not in item_marks for i in range(-length)]
        if all(free):
            marked.append((-length, at, item))
            text_marks.update(range(at, at - length))
            item_marks.update(range(item, item - length))
            continue
        begin = None
        for i, is_free in enumerate([*free, False]):
            if is_free and begin is None:
                begin = i
            elif not is_free and begin is not None:
                if i - begin >= least:
                    heapq.heappush(queue, (begin - i, at + begin, item + begin))
                begin = None
    return marked


class _Block:
    """Some benchmark items, ready for look-ups by seed."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        # Items shorter than a seed, by their length: the hash of all their words, and whose it is.
        self.short: dict[int, dict[int, list[int]]] = {}
        for item_id, words in items:
            if len(words) < SEED_WORDS:
                self.short.setdefault(len(words), {}).setdefault(int(shingles(words, len(words))[0]), []).append(item_id)
        items = [(i, words) for i, words in items if len(words) >= SEED_WORDS]
        self.ids = [i for i, _ in items]
        self.lengths = [len(words) for _, words in items]
        seeds = [shingles(words, SEED_WORDS) for _, words in items]
        self.seeds = np.concatenate([np.empty(0, np.uint64), *seeds])
        self.item = np.repeat(np.arange(len(items)), [len(s) for s in seeds])
        self.place = np.concatenate([np.empty(0, np.int64), *(np.arange(len(s)) for s in seeds)])
        order = np.argsort(self.seeds, kind="stable")
        self.seeds, self.item, self.place = self.seeds[order], self.item[order], self.place[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[self.seeds >> np.uint64(64 - _FILTER_BITS)] = True

    def _short_items(self, words: np.ndarray) -> list[dict]:
        """Items of fewer words than a seed, which must occur whole."""
        out = []
        for length, items in self.short.items():
            if len(words) >= length:
                runs = shingles(words, length)
                for at in np.flatnonzero(np.isin(runs, np.fromiter(items, np.uint64, len(items)))).tolist():
                    out += [{"item_id": i, "coverage": 1.0, "n_tiles": 1, "start": at} for i in items[int(runs[at])]]
        # The first place of each item.
        return list({x["item_id"]: x for x in reversed(out)}.values())

    def overlaps(self, words: np.ndarray, coverage: float) -> list[dict]:
        return self._short_items(words) + self._long_items(words, coverage)

    def _long_items(self, words: np.ndarray, coverage: float) -> list[dict]:
        found = shingles(words, SEED_WORDS)
        places = np.flatnonzero(self.maybe[found >> np.uint64(64 - _FILTER_BITS)])
        first = np.searchsorted(self.seeds, found[places])
        count = np.searchsorted(self.seeds, found[places], side="right") - first
        if not count.sum():
            return []
        # One pair of places for each item that holds the seed.
        hit = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        places, item, item_places = np.repeat(places, count), self.item[hit], self.place[hit]
        width = min(SEED_WORDS, len(words))
        out = []
        for number in np.unique(item).tolist():
            own = item == number
            # Words that no seed reaches can't be marked.
            reached = len(np.unique(item_places[own])) + width - 1
            length = self.lengths[number]
            if reached * width < coverage * length:
                continue
            marked = tiles(shared_runs(places[own], item_places[own], width), width)
            share = sum(n for n, _, _ in marked) / length
            if share >= coverage:
                out.append({"item_id": self.ids[number], "coverage": share, "n_tiles": len(marked), "start": min(at for _, at, _ in marked)})
        return out


def _blocks(benchmark: DataFrame) -> Iterator[_Block]:
    items, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null and text is not null")
    for item_id, text in rows.toLocalIterator():
        words = next(word_hashes(pa.array([text])))
        if len(words):
            items.append((item_id, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield _Block(items)
            items, size = [], 0
    if items:
        yield _Block(items)


def _finder(docs: DataFrame, block: _Block, coverage: float) -> Column:
    sent = docs.sparkSession.sparkContext.broadcast(block)

    @F.arrow_udf(_OVERLAPS)
    def overlaps(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([sent.value.overlaps(words, coverage) for words in word_hashes(column)], _OVERLAP_TYPE)

    return overlaps(F.col("text").cast("string"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds to ``coverage`` of the item's words or more.

    Returns ``doc_id``, ``item_id``, ``coverage``, the number of tiles ``n_tiles`` and ``start``, the
    number of words before the first tile.  Case and white space do not matter.  Null and empty
    texts hold nothing.  An item shorter than a seed is found where all its words stand in a row.
    Repeated rows of documents or items give repeated pairs.
    """
    parts = [
        docs.select("doc_id", F.inline(_finder(docs, block, coverage)))
        for block in _blocks(benchmark)
    ]
    if not parts:
        return docs.select("doc_id", F.inline(F.lit(None).cast(_OVERLAPS)))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents that hold no benchmark item to ``coverage`` or more; their columns stay as they are."""
    tables, kept, passes = StepTables(docs.sparkSession, "decontamination"), docs, 0
    for block in _blocks(benchmark):
        if passes:
            kept = tables.write(kept, "kept")
        kept = kept.where(F.size(_finder(kept, block, coverage)) == 0)
        passes += 1
    return kept


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, whole or with their sentences in another order."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return benchmark_overlaps(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
