"""Toxicity scores of documents from their restored words.

Disguised words are restored first (see ``restoring``).  A bounded sample of labelled
documents then shows which word beginnings toxic documents have much more often than
others; a document's score follows from the weights of the words it holds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biaslens.llm.restoring import SPREAD, SUSPICIOUS, Restorer, character_model
from biaslens.llm.words import shingles, word_hashes

# Labelled documents of each kind that the model is fitted on, about.
SAMPLE_PER_LABEL = 4_000
# Lengths of the word beginnings that are weighed; a shorter word counts with its end.
BEGINNINGS = (4, 5, 6)
# Likelihood-ratio statistic from which on a beginning counts as a sign of toxicity.
LEAST_EVIDENCE = 16.0
# Words whose weight a task remembers.
REMEMBERED = 200_000

_LETTERS = re.compile(r"[^\W\d_]+")


class _Weights(dict):
    """The weight of a piece of text between blanks, worked out once."""

    def __init__(self, restorer: Restorer, weights: dict[str, float]):
        super().__init__()
        self.restorer, self.weights = restorer, weights

    def __missing__(self, piece: str) -> float:
        if len(self) >= REMEMBERED:
            # What came first is what comes most often.
            frequent = list(islice(self.items(), REMEMBERED // 2))
            self.clear()
            self.update(frequent)
        found = sum(max(self.weights.get(x, 0.0) for x in beginnings(w)) for w in words_of(piece, self.restorer))
        self[piece] = found
        return found

    def of(self, text: str) -> float:
        text = text.lower()
        total = sum(map(self.__getitem__, set(text.split())))
        for found in SPREAD.finditer(text):
            for word in set(self.restorer.restore(found[0], spread=True).split()):
                total += self[word]
        return total


def words_of(piece: str, restorer: Restorer) -> set[str]:
    """The words in a lower-case piece of text, as written and as restored."""
    words = set(_LETTERS.findall(piece))
    if SUSPICIOUS.search(piece):
        words.update(restorer.restore(piece).split())
    return words


def beginnings(word: str) -> set[str]:
    return {(word + "$")[:n] for n in BEGINNINGS}


def _with_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the smallest shingle hash, which near copies mostly share."""
    for batch in batches:
        least = [int(shingles(w, 5).min() >> np.uint64(1)) if len(w) else 0 for w in word_hashes(batch.column(0))]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.int64())], ["text", "toxic", "fold", "sketch"])


def _count_beginnings(restorer: Restorer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = set()
                for piece in set(text.lower().split()):
                    for word in words_of(piece, restorer):
                        found |= beginnings(word)
                counts[toxic].update(found)
        for toxic, counted in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counted), pa.string()), pa.array([toxic] * len(counted), pa.int32()), pa.array(list(counted.values()), pa.int64())],
                ["beginning", "toxic", "n"],
            )

    return run


def _weigh(sample: DataFrame, restorer: Restorer) -> dict[str, float]:
    """Log odds of the beginnings that are a clear sign of toxicity."""
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return {}
    counted = sample.select("text", "toxic").mapInArrow(_count_beginnings(restorer), "beginning string, toxic int, n long")
    a, b = F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)), F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0))
    table = counted.groupBy("beginning").agg(a.alias("a"), b.alias("b"))
    share = F.lit(bad / (bad + good))
    n = F.col("a") + F.col("b")
    ratio = 2 * (F.col("a") * F.log(F.greatest("a", F.lit(1)) / (n * share)) + F.col("b") * F.log(F.greatest("b", F.lit(1)) / (n * (1 - share))))
    odds = F.log((F.col("a") + 0.5) / (bad + 1)) - F.log((F.col("b") + 0.5) / (good + 1))
    clear = table.where((ratio >= LEAST_EVIDENCE) & (odds > 1)).select("beginning", odds)
    return dict(map(tuple, clear.collect()))


def _calibrate(found: list[tuple[float, int]]) -> tuple[float, float]:
    """Logistic regression of the label on the logarithm of a document's weight."""
    # One clean document without signs keeps the fit defined for any labels.
    x = np.array([[1.0, np.log1p(w)] for w, _ in found] + [[1.0, 0.0]])
    y = np.array([float(label) for _, label in found] + [0.0])
    beta, ridge = np.zeros(2), np.diag([0.01, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ beta)
        beta = beta + np.clip(step, -3, 3)
    return float(beta[0]), float(beta[1])


def toxicity_scorer(docs: DataFrame, labels: DataFrame) -> Callable[[str], Column]:
    """Learn from ``labels`` (doc_id, toxic) and return a function from a text column to its score.

    The score lies between 0 and 1; from 0.5 on, toxic is the likelier label.  The character
    model counts all texts of ``docs``; the word weights come from about SAMPLE_PER_LABEL
    labelled documents of each kind, of which near copies count once.  Labels other than 0 and
    1 and those without a document are left out.  Null texts count as empty.  Without toxic
    labels every score is low.
    """
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = F.pmod(F.xxhash64("labelled_id", F.lit("sample")), F.lit(1_000_000))
    chosen = F.lit(False)
    for toxic, n in sizes.items():
        chosen = chosen | ((F.col("toxic") == toxic) & (order < int(1_000_000 * min(1.0, SAMPLE_PER_LABEL / n))))
    fold = F.pmod(F.xxhash64("labelled_id", F.lit("fold")), F.lit(4)).cast("int")
    # The sample's size is bounded, so its ids can be sent to all tasks.
    picked = F.broadcast(known.where(chosen).withColumn("fold", fold))
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sample = texts.join(picked, texts["doc_id"] == picked["labelled_id"]).select("text", "toxic", "fold")
    sample = sample.mapInArrow(_with_sketch, "text string, toxic int, fold int, sketch long").dropDuplicates(["sketch", "toxic"]).cache()

    restorer = Restorer(character_model(docs))
    weights = _weigh(sample.where("fold > 0"), restorer)

    @F.arrow_udf("double")
    def weight(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known_weights = _Weights(restorer, weights)
        for column in columns:
            yield pa.array([known_weights.of(text.as_py() or "") for text in column], pa.float64())

    base, slope = _calibrate([tuple(r) for r in sample.where("fold = 0").select(weight("text"), "toxic").collect()])
    sample.unpersist()

    def score(column: str) -> Column:
        return 1 / (1 + F.exp(-(F.lit(base) + F.lit(slope) * F.log1p(weight(F.col(column).cast("string"))))))

    return score


def held_out(column: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: one in five, by the checksum of its id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; labels of held-out documents are not used."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    score = toxicity_scorer(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
