"""Additive models for training sets that grow in steps.

Every row has a ``slice``; step ``s`` trains on the rows whose slice is below ``s``.  Each table
has one value column per step, so a row is read once per effect, however many steps use it.
Rows that a join shuffles carry their keys and rating, but no value per step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biaslens.operators.effects import Effect
from biaslens.operators.joins import lookup_all

Store = Callable[[DataFrame, str], tuple[DataFrame, int]]


def growing_scores(train: DataFrame, test: DataFrame, steps: int, effects: list[Effect], lam: float, store: Store) -> DataFrame:
    """Fit ``effects`` in order at each step and score all test rows.

    ``train`` has ``rating``, ``slice`` (0 to ``steps - 1``) and the effects' keys.  A key without
    rows adds 0 to a prediction; test rows where that holds for a key that can't be null are
    counted in ``n_cold``.  One row per step that has train rows: ``step``, ``n_train``,
    ``n_cold``, ``rmse`` (null without test rows).
    """
    points = range(1, steps + 1)
    used = {s: F.col("slice") < s for s in points}
    whole = train.agg(*[F.count_if(used[s]).alias(f"n{s}") for s in points], *[F.avg(F.when(used[s], F.col("rating"))).alias(f"mu{s}") for s in points]).first()
    points = [s for s in points if whole[f"n{s}"]]
    if not points:
        return train.sparkSession.createDataFrame([], "step int, n_train long, n_cold long, rmse double")
    keys = [e.key for e in effects]
    # What the fitted effects leave of a row per step; rows are joined to the tables before that is computed.
    left = {s: F.col("rating") - F.lit(whole[f"mu{s}"]) for s in points}
    tables: list[tuple[DataFrame, str, bool, int]] = []
    missing = {s: F.lit(False) for s in points}
    for j, effect in enumerate(effects):
        # A step's value is null where none of the key's rows belong to it.
        sums = [F.sum(F.when(used[s], left[s])) / (F.count_if(used[s]) + F.lit(float(lam))) for s in points]
        values = {s: f"e{j}_{s}" for s in points}
        rows = lookup_all(train.select("slice", "rating", *keys), tables)
        table, n = store(rows.groupBy(effect.key).agg(*[v.alias(values[s]) for s, v in zip(points, sums, strict=True)]), effect.name)
        tables.append((table, effect.key, effect.null_safe, n))
        left = {s: left[s] - F.coalesce(values[s], F.lit(0.0)) for s in points}
        if not effect.null_safe:
            missing = {s: missing[s] | F.col(values[s]).isNull() for s in points}
    scored = lookup_all(test.select("rating", *keys), tables)
    found = scored.agg(*[F.count_if(missing[s]).alias(f"c{s}") for s in points], *[F.sqrt(F.avg(left[s] ** 2)).alias(f"e{s}") for s in points])
    rows = [F.struct(F.lit(s).alias("step"), F.lit(whole[f"n{s}"]).cast("long").alias("n_train"), F.col(f"c{s}").alias("n_cold"), F.col(f"e{s}").alias("rmse")) for s in points]
    return found.select(F.inline(F.array(*rows)))
