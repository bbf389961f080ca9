"""Exactly-once tables written from ``foreachBatch``.

A micro-batch can run more than once: when a query stops after writing a
batch but before recording it as done, the restarted query replays the same
batch (same ``batch_id``, same input).  ``BatchLog`` makes such replays
harmless without deleting anything:

* each attempt appends its rows tagged with ``batch_id`` and a fresh ``attempt`` id;
* only after the rows are written does it append one commit row for that attempt;
* readers keep, per ``batch_id``, the rows of one committed attempt (the smallest id).

Rows of an attempt that died before committing are never read, and a replayed
batch contributes its rows once.  The commit table has one row per batch, so
the join that applies it stays small however much data flows through.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())]
)


class BatchLog:
    """An append-only table at ``path`` fed one micro-batch at a time."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    @property
    def rows_path(self) -> str:
        return f"{self.path}/rows"

    @property
    def commits_path(self) -> str:
        return f"{self.path}/commits"

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of one batch attempt, then commit the attempt."""
        attempt = uuid.uuid4().hex
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        (
            df.select(*cols, F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(attempt).alias("attempt"))
            .write.mode("append")
            .parquet(self.rows_path)
        )
        spark = df.sparkSession
        spark.createDataFrame([(int(batch_id), attempt)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.commits_path
        )

    def _read(self, spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
        try:
            return spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return spark.createDataFrame([], schema)

    def read(self, spark: SparkSession, with_batch: bool = False) -> DataFrame:
        """The committed rows: one attempt per batch, each batch once."""
        full = T.StructType(list(self.schema.fields) + list(COMMIT_SCHEMA.fields))
        rows = self._read(spark, self.rows_path, full)
        chosen = (
            self._read(spark, self.commits_path, COMMIT_SCHEMA)
            .groupBy("batch_id")
            .agg(F.min("attempt").alias("attempt"))
        )
        kept = rows.join(chosen, ["batch_id", "attempt"], "left_semi")
        names = [f.name for f in self.schema.fields] + (["batch_id"] if with_batch else [])
        return kept.select(*names)


def latest_per_key(log: BatchLog, spark: SparkSession, keys: list[str]) -> DataFrame:
    """For an update-mode log (each batch writes the new value of the keys it touched), the newest row per key."""
    rows = log.read(spark, with_batch=True)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    return rows.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
