"""Read text members of zip archives as lines, in parallel across archives.

Rating and movie files are often shipped inside zip archives.  The archives
are listed with Spark's ``binaryFile`` source, reading paths only, and the
paths are spread over tasks.  Each task opens its archives through pyarrow's
filesystem layer (local, HDFS or object stores alike) and streams the chosen
members line by line in bounded batches.  An archive's bytes therefore never
pass through a shuffle or the driver, and a member of any size is read with
constant memory.
"""

from __future__ import annotations

import fnmatch
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_LINE_SCHEMA = "archive STRING, member STRING, line_no BIGINT, line STRING"

# Lines handed to Spark per Arrow batch.
BATCH_ROWS = 65536


def filesystem_of(path: str):
    """The pyarrow filesystem and inner path for a path as Spark writes it (``file:/x``, ``s3a://b/x``, ``/x``)."""
    from pyarrow import fs

    if path.startswith("file:"):
        path = "file://" + "/" + path[len("file:"):].lstrip("/")
    elif "://" not in path:
        path = "file://" + "/" + path.lstrip("/")
    elif path.startswith("s3a://") or path.startswith("s3n://"):
        path = "s3://" + path.split("://", 1)[1]
    return fs.FileSystem.from_uri(path)


def _open(path: str):
    """Open ``path`` (a Hadoop-style URI as listed by Spark) as a seekable binary file."""
    filesystem, inner = filesystem_of(path)
    return filesystem.open_input_file(inner)


def _wanted(name: str, members: list[str] | None) -> bool:
    if name.endswith("/"):
        return False
    if not members:
        return True
    base = name.rsplit("/", 1)[-1]
    return any(fnmatch.fnmatchcase(name, m) or fnmatch.fnmatchcase(base, m) for m in members)


def _archive_lines(path: str, members: list[str] | None, encoding: str) -> Iterator[pd.DataFrame]:
    archive = path.rsplit("/", 1)[-1]
    with _open(path) as raw, zipfile.ZipFile(raw) as zf:
        for info in zf.infolist():
            if not _wanted(info.filename, members):
                continue
            buf_no, buf_line = [], []
            with zf.open(info) as member:
                for no, data in enumerate(member, start=1):
                    if data.endswith(b"\n"):
                        data = data[:-1]
                    buf_no.append(no)
                    buf_line.append(data.decode(encoding, errors="replace"))
                    if len(buf_no) >= BATCH_ROWS:
                        yield _frame(archive, info.filename, buf_no, buf_line)
                        buf_no, buf_line = [], []
            if buf_no:
                yield _frame(archive, info.filename, buf_no, buf_line)


def _frame(archive: str, member: str, nos: list[int], lines: list[str]) -> pd.DataFrame:
    return pd.DataFrame(
        {"archive": archive, "member": member, "line_no": pd.Series(nos, dtype="int64"), "line": lines}
    )


def zip_member_lines(
    spark: SparkSession,
    folder: str,
    members: list[str] | None = None,
    archive_glob: str = "*.zip",
    encoding: str = "utf-8",
) -> DataFrame:
    """One row per line of every chosen member of every zip archive under ``folder``.

    ``members`` are exact names or glob patterns, matched against the member's
    full name or its last path part (``ratings.dat`` picks
    ``ml-10M100K/ratings.dat``); ``None`` reads every member.  Line numbers
    count from 1 within each member; a line keeps everything but its final
    newline, so a ``\\r`` before it stays for the parsers to judge.
    """
    paths = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", archive_glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path")
    )
    n = paths.count()
    if n == 0:
        return spark.createDataFrame([], ARCHIVE_LINE_SCHEMA)
    wanted = list(members) if members else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                yield from _archive_lines(path, wanted, encoding)

    # A fixed partition count (one archive per task up to the parallelism) keeps
    # adaptive execution from folding the tiny path rows into a single task.
    parts = max(1, min(n, spark.sparkContext.defaultParallelism * 4))
    return paths.repartition(parts, F.col("path")).mapInPandas(read, ARCHIVE_LINE_SCHEMA)
