"""Files that tasks write to shared storage, committed through a manifest.

A task writes each file under a name that no other attempt uses and returns a row about
it.  Spark commits the rows of exactly one attempt of each task; only the files that they
name are then moved to their final names.  What a lost or repeated attempt has written
stays under its temporary name, and no reader looks at it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from biaslens.llm.tables import StepTables

MANIFEST = "section int, number int, file string, n_records long, n_items long, n_bytes long"


def store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    return fs.FileSystem.from_uri(re.sub(r"^(?:file:)?/+", "file:///", path))


class FileRoller:
    """Writes the files of one task attempt; the caller says when the next one begins.

    Files are named by section and number; a section is written by one task only.
    """

    def __init__(self, folder: str, suffix: str):
        self.files, self.folder = store(folder)
        self.suffix, self.section, self.number = suffix, TaskContext.get().partitionId(), 0
        self.attempt = uuid.uuid4().hex
        self.files.create_dir(f"{self.folder}/_temporary", recursive=True)
        self.rows: list[dict] = []
        self.out = None

    def write(self, data: bytes, records: int = 0, items: int = 0) -> None:
        if self.out is None:
            name = f"_temporary/{self.attempt}-{len(self.rows)}{self.suffix}"
            self.out = self.files.open_output_stream(f"{self.folder}/{name}")
            self.rows.append({"section": self.section, "number": self.number, "file": name, "n_records": 0, "n_items": 0, "n_bytes": 0})
        self.out.write(data)
        row = self.rows[-1]
        row["n_records"] += records
        row["n_items"] += items
        row["n_bytes"] += len(data)

    @property
    def size(self) -> int:
        return self.rows[-1]["n_bytes"] if self.out else 0

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.out = None
            self.number += 1

    def begin_section(self, section: int) -> None:
        self.close()
        self.section, self.number = section, 0

    def manifest(self) -> pa.RecordBatch:
        types = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        names = ["section", "number", "file", "n_records", "n_items", "n_bytes"]
        return pa.RecordBatch.from_pylist(self.rows, pa.schema(list(zip(names, types, strict=True))))


def publish(written: DataFrame, folder: str, tables: StepTables) -> DataFrame:
    """Run the writing tasks behind ``written`` and move their files to names in order; returns the manifest."""
    attempts = tables.write(written, "attempts")

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = store(folder)
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                suffix = row["file"].partition(".")[2]
                final = f"part-{row['section']:05d}-{row['number']:05d}.{suffix}"
                # A repeated attempt finds the file moved already.
                if files.get_file_info(f"{root}/{row['file']}").type != fs.FileType.NotFound:
                    files.move(f"{root}/{row['file']}", f"{root}/{final}")
                row["file"] = final
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    return tables.write(attempts.mapInArrow(move, MANIFEST), "manifest")
