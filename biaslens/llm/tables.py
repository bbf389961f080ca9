"""Tables that a job writes to the shared checkpoint folder and reads back.

A written table cuts the lineage: after an executor is lost, Spark recomputes
from the last written table, not from the start.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from biaslens.workspace import checkpoint_root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


class StepTables:
    """The tables of one run; those no longer needed can be deleted before it ends."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = fresh_folder(spark, name)
        self._made: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the written table."""
        path = f"{self.folder}/{name}-{len(self._made)}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._made.append((table, path))
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables that this run wrote and that no later step reads."""
        for made in [path for table, path in self._made if any(table is x for x in tables)]:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
