"""Mixing sources to target sizes by balanced sampling (the cube method).

Every document of a source is wanted the same number of times: its source's target over
its source's size.  The whole part of that number is taken as full copies; the rest is a
chance of one more copy.  The cube method turns these chances into yes or no: it takes
three undecided documents at a time and moves their chances along the one direction that
changes neither the expected number of documents nor the expected number of words, until
one of them is decided.  Blocks of a source are settled in parallel, each leaving two
documents undecided at most; these are settled in further rounds, and the last two of a
source fall so that its words come nearest to the target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biaslens.llm.tables import StepTables
from biaslens.operators.recommend import global_rank

# Undecided documents that one task settles at once.
BLOCK_DOCUMENTS = 4_000
# A mix repeats no source more often than this.
MOST_REPEATS = 2.0

_STEP = "source_no long, doc_id long, size long, chance double, taken_extra int"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blank, tab and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def flight(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Settle chances to 0 or 1, keeping their sum and their sum weighted by size; two may stay open."""
    out = chances.astype(float).copy()
    size, draws = sizes.astype(float).tolist(), rng.random(len(out) + 1).tolist()
    held: list[int] = []
    for unit, chance in enumerate(out.tolist()):
        if not 0.0 < chance < 1.0:
            continue
        held.append(unit)
        if len(held) < 3:
            continue
        a, b, c = held
        way = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(way):
            way = (1.0, -1.0, 0.0)
        up = min((1 - out[k]) / v if v > 0 else -out[k] / v for k, v in zip(held, way, strict=True) if v)
        down = min(out[k] / v if v > 0 else (out[k] - 1) / v for k, v in zip(held, way, strict=True) if v)
        step = up if draws[unit] * (up + down) < down else -down
        for k, v in zip(held, way, strict=True):
            out[k] += step * v
        # The unit that met its bound is settled, whatever rounding says.
        nearest = min((k for k, v in zip(held, way, strict=True) if v), key=lambda k: min(out[k], 1 - out[k]))
        out[nearest] = round(out[nearest])
        for k in held:
            if min(out[k], 1 - out[k]) < 1e-9:
                out[k] = round(out[k])
        held = [k for k in held if 0.0 < out[k] < 1.0]
    return out


def _settle(last: bool, seed: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        # Large documents first, so that small ones are left at the end.
        block = block.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
        sizes, chances = block["size"].to_numpy(), block["chance"].to_numpy()
        rng = np.random.default_rng([seed, int(block["source_no"][0]), int(block["doc_id"].min()) & (2**63 - 1)])
        settled = flight(sizes, chances, rng)
        open_units = np.flatnonzero((settled > 0) & (settled < 1))
        if last and len(open_units):
            lack = float(chances @ sizes - sizes[settled == 1].sum())
            ways = [(abs(lack - sum(sizes[u] for i, u in enumerate(open_units) if way >> i & 1)), way) for way in range(1 << len(open_units))]
            for i, unit in enumerate(open_units):
                settled[unit] = min(ways)[1] >> i & 1
        if last:
            # One more document in or out, if that brings the words nearer to the target.
            lack = float(chances @ sizes - settled @ sizes)
            changed = np.abs(lack - np.where(settled == 1, -sizes, sizes))
            if len(changed) and changed.min() < abs(lack):
                settled[changed.argmin()] = 1 - settled[changed.argmin()]
        taken = np.where(settled == 1, 1, np.where(settled == 0, 0, -1)).astype("int32")
        return block.assign(chance=settled, taken_extra=taken)[["source_no", "doc_id", "size", "chance", "taken_extra"]]

    return run


def source_targets(sizes: DataFrame, weights: list[float], share: float, tables: StepTables) -> DataFrame:
    """Add ``source_no`` (by code point, null last), ``target`` and ``rate`` to a table of source and source_size.

    The weights repeat over the sources in order.  A target stops at MOST_REPEATS times the
    source's size; what is above is shared out again by weight, until none is above.
    """
    ranked = global_rank(sizes, [F.col("source").isNull(), F.col("source")], tables.write, column="source_no")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = tables.write(ranked.withColumns({"weight": weight, "most": F.col("source_size") * MOST_REPEATS}), "sources")
    wanted = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * level >= F.col("most")
        row = ranked.agg(
            F.count(F.when(full, 1)), F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        # Without open sources or with none newly full, the level stands.
        if row[2] is None or (row[0] == capped and level):
            break
        capped, level = row[0], (wanted - row[1]) / row[2]
    target = F.least(F.col("weight") * level, F.col("most"))
    rate = F.when(F.col("source_size") > 0, F.least(target / F.col("source_size"), F.lit(MOST_REPEATS))).otherwise(0.0)
    return ranked.select("source", "source_no", "source_size", target.alias("target"), rate.alias("rate"))


def mix_sources(docs: DataFrame, weights: list[float], share: float, seed: int = 0) -> DataFrame:
    """Decide how often the mix takes each document.

    Reads ``doc_id`` (long), ``text`` and ``source``.  Returns ``doc_id``, ``source``, ``size`` in
    words, ``source_size``, the source's ``target`` and ``copies`` (0, 1 or 2); the mix as a whole
    aims at ``share`` times the size of all documents.  Null texts have size 0, null sources are
    one source.  Rows that repeat a doc_id within a source are one document with the size of all.
    The same documents and seed give the same mix, however they are spread over tasks.
    """
    tables = StepTables(docs.sparkSession, "mixing")
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count(F.col("text").cast("string")).alias("size"))
    units = tables.write(slim.groupBy("doc_id", "source").agg(F.sum("size").alias("size")), "units")
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    counts = sizes.select("source", "n_docs")
    sources = source_targets(sizes.drop("n_docs"), weights, share, tables)
    sources = tables.write(sources.join(counts, sources["source"].eqNullSafe(counts["source"])).drop(counts["source"]), "targets")
    joined = units.join(sources, units["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    planned = tables.write(joined.withColumns({"whole": F.floor("rate").cast("int"), "chance": F.col("rate") - F.floor("rate")}), "planned")

    # Undecided documents without an id can't be told apart, so they only get whole copies.
    left = planned.where("chance > 0 and doc_id is not null").select("source_no", "doc_id", "size", "chance", "n_docs")
    most = left.agg(F.max("n_docs")).first()[0] or 0
    settled = []
    while True:
        last = most <= BLOCK_DOCUMENTS
        blocks = F.ceil(F.col("n_docs") / BLOCK_DOCUMENTS)
        block = F.pmod(F.xxhash64("doc_id", F.lit(len(settled))), blocks)
        step = left.withColumn("block", block).groupBy("source_no", "block").applyInPandas(_settle(last, seed + len(settled)), _STEP)
        step = tables.write(step, "settled")
        settled.append(step.where("taken_extra >= 0").select("source_no", "doc_id", "taken_extra"))
        if last:
            break
        left = step.where("taken_extra < 0").drop("taken_extra")
        found = left.groupBy("source_no").agg(F.count("*").alias("n_docs"))
        left = left.join(found, "source_no")
        most = found.agg(F.max("n_docs")).first()[0] or 0
    extra = settled[0]
    for part in settled[1:]:
        extra = extra.union(part)
    copies = (F.col("whole") + F.coalesce("taken_extra", F.lit(0))).cast("int")
    return planned.join(extra, ["source_no", "doc_id"], "left").select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, weights: list[float], share: float, seed: int = 0) -> DataFrame:
    """The mix itself: the columns of ``docs``, each row as often as the mix takes it."""
    plan = mix_sources(docs, weights, share, seed).where("copies > 0").select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "copies")
    same = docs["doc_id"].eqNullSafe(plan["_id"]) & docs["source"].eqNullSafe(plan["_source"])
    repeated = docs.join(plan, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*docs.columns)


# Weights of the sources in order, and the size of the mix against all documents.
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
MIX_SHARE = 1.5


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, repeats counted."""
    mix = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"), SOURCE_WEIGHTS, MIX_SHARE)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), "source", "copies")
