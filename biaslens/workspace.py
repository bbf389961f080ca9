"""Run-scoped storage for the tables a job writes.

Every job in this package writes its important intermediate tables (joined
ratings, splits, fitted effects, predictions) as Parquet and reads them back.
That gives each table a durable home, cuts the lineage so a lost executor only
recomputes from the last written table, and lets later steps in the same run
reuse a table instead of recomputing it.

The tables live under the folder the cluster names in ``spark.checkpoint.dir``
(shared storage on a real cluster).  Only a local-mode session without a
checkpoint folder, such as a test session, gets one under its warehouse folder;
on a cluster an unset ``spark.checkpoint.dir`` is an error, because a folder on
one machine is not visible to the executors of another.

Tables are remembered by the state of their input files (``input_version``), so
new or changed files are read by the next request of the same session.
"""

from __future__ import annotations

import hashlib
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCK = threading.Lock()
_WORKSPACES: dict[str, Workspace] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a local-mode session without one gets its own."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage shared by all executors")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints-{uuid.uuid4().hex[:12]}"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def input_version(spark: SparkSession, folder: str, *names: str) -> str:
    """A digest of the paths, sizes and times of the files behind tables of a folder.

    It changes whenever a file is added, replaced or removed.
    """
    digest = hashlib.sha256()
    conf = spark._jsc.hadoopConfiguration()
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
        files = path.getFileSystem(conf)
        found = []
        if files.exists(path):
            listing = files.listFiles(path, True)
            while listing.hasNext():
                status = listing.next()
                found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
        digest.update(repr((name, sorted(found))).encode())
    return digest.hexdigest()[:16]


class Written:
    """A table written by the workspace: its DataFrame, location and (counted on first use) row count."""

    def __init__(self, df: DataFrame, path: str):
        self.df = df
        self.path = path
        self._rows: int | None = None
        self._lock = threading.Lock()

    @property
    def rows(self) -> int:
        """Exact row count, read from the written files once and then remembered."""
        with self._lock:
            if self._rows is None:
                self._rows = self.df.count()
            return self._rows


class Workspace:
    """A folder of tables written during one run of one Spark application."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        base = root or checkpoint_root(spark)
        self.root = f"{base.rstrip('/')}/biaslens-{uuid.uuid4().hex[:12]}"
        self._done: dict[str, Written] = {}
        self._lock = threading.Lock()

    @staticmethod
    def of(spark: SparkSession) -> Workspace:
        """The workspace shared by all jobs of this Spark application."""
        app = spark.sparkContext.applicationId
        with _LOCK:
            ws = _WORKSPACES.get(app)
            if ws is None or ws.spark is not spark:
                ws = Workspace(spark)
                _WORKSPACES[app] = ws
            return ws

    def path(self, name: str, key: tuple = ()) -> str:
        tag = hashlib.sha1(repr(key).encode()).hexdigest()[:10] if key else "t"
        return f"{self.root}/{name}/{tag}"

    def write(self, df: DataFrame, name: str, key: tuple = (), partition_by: list[str] | None = None) -> Written:
        """Write ``df`` as the table ``name`` (for the given parameters) and read it back."""
        path = self.path(name, key)
        # Zstandard keeps the tables, which are several times the input, smaller than the default codec.
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        # With the schema given, an empty partitioned table can be read as well.
        return Written(self.spark.read.schema(df.schema).parquet(path).select(*df.columns), path)

    def table(self, name: str, key: tuple, build, partition_by: list[str] | None = None) -> Written:
        """Return the table ``name`` for ``key``, building and writing it once per run."""
        full = repr((name,) + tuple(key))
        with self._lock:
            hit = self._done.get(full)
        if hit is not None:
            return hit
        written = self.write(build(), name, key, partition_by=partition_by)
        with self._lock:
            self._done.setdefault(full, written)
            return self._done[full]

    def fresh_folder(self, name: str) -> str:
        """A new, unused folder under the workspace for a job's own output."""
        return f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"
