"""Web archives (WARC) of pages: written in shards, committed by manifest, read back.

Pages are sorted by id and cut into shards of equal numbers of pages, so the same pages
give the same files on any cluster.  A file is closed once it has FILE_BYTES compressed;
every record is a gzip member of its own.  Of pages with equal contents only the first is
stored whole, the others are ``revisit`` records that name it.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biaslens.llm.files import MANIFEST, FileRoller, publish, store
from biaslens.llm.tables import StepTables, fresh_folder
from biaslens.operators.recommend import global_rank

FILE_BYTES = 256 << 20
SHARD_PAGES = 2_000
# The first pages of all shards are sent to every task.
MOST_SHARDS = 100_000
# Shorter contents are always stored whole.
LEAST_REVISIT = 100
# Pages don't say when they were fetched; a fixed date keeps files the same on every run.
DATE = "1970-01-01T00:00:00Z"

_READ_BYTES = 1 << 20


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def _record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    fields = [*fields, ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """The compressed record of a page; with ``refers_to`` it only names the page with the same contents."""
    digest = hashlib.sha256(payload).hexdigest()
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_id(page_id, digest)), ("WARC-Date", DATE)]
    if url:
        fields.append(("WARC-Target-URI", re.sub(r"\s", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url)))
    if page_id is not None:
        fields.append(("Page-ID", str(page_id)))
    if refers_to is not None:
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
        fields += [("WARC-Refers-To", record_id(refers_to, digest)), ("Refers-To-Page-ID", str(refers_to))]
    fields += [("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http; msgtype=response")]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return _record(fields, block + payload if refers_to is None else block)


def read_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields and the block of each record of an archive, one at a time."""
    files, path = store(path)
    with files.open_input_stream(path) as file:
        data = file.read(_READ_BYTES)
        while data:
            unpacker, parts = zlib.decompressobj(31), []
            while not unpacker.eof:
                parts.append(unpacker.decompress(data))
                data = unpacker.unused_data if unpacker.eof else file.read(_READ_BYTES)
                if not data and not unpacker.eof:
                    raise ValueError(f"{path} ends within a record")
            data = data or file.read(_READ_BYTES)
            head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield fields, rest[: int(fields["Content-Length"])]


def _revisits(pages: DataFrame) -> DataFrame:
    """Pages whose contents an earlier page has as well: page_id, digest and that page."""
    keyed = pages.where("page_id is not null").select("page_id", F.sha2(F.col("payload"), 256).alias("digest"), F.length("payload").alias("n")).where(F.col("n") >= LEAST_REVISIT)
    first = keyed.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("last > refers_to").drop("last")
    return keyed.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def _shard_starts(pages: DataFrame, tables: StepTables) -> np.ndarray:
    """The first page of every shard but the first; at most MOST_SHARDS numbers."""
    ranked = global_rank(pages.select("page_id").where("page_id is not null"), [F.col("page_id")], tables.write, column="place")
    pages_each = max(SHARD_PAGES, -(-ranked.count() // MOST_SHARDS))
    starts = ranked.where((F.col("place") - 1) % pages_each == 0).select("page_id").collect()
    return np.unique([r[0] for r in starts])[1:]


def _write(folder: str, file_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller, shard, page, known = FileRoller(folder, ".warc.gz"), None, None, {}
        for batch in batches:
            for i in range(len(batch)):
                number, page_id, digest, refers_to, url, payload = (batch.column(k)[i].as_py() for k in range(6))
                if number != shard:
                    shard = number
                    roller.begin_section(number)
                if page_id != page:
                    page, known = page_id, {}
                if digest is not None:  # comes before the page itself
                    known[digest] = refers_to
                    continue
                if roller.out is None:
                    info = [("WARC-Type", "warcinfo"), ("WARC-Record-ID", record_id(page_id, "info")), ("WARC-Date", DATE), ("Content-Type", "application/warc-fields")]
                    roller.write(_record(info, b"format: WARC File Format 1.1\r\n"))
                earlier = known.get(hashlib.sha256(payload).hexdigest()) if known else None
                roller.write(page_record(page_id, url, payload, earlier), records=1, items=len(payload))
                if roller.size >= file_bytes:
                    roller.close()
        roller.close()
        yield roller.manifest()

    return run


def write_archives(pages: DataFrame, folder: str, tables: StepTables, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` (page_id long, url, html) to ``folder``; returns the manifest.

    Null html is empty contents.  Of pages with equal contents of LEAST_REVISIT bytes or more
    the smallest page_id is stored whole.  Rows with a null page_id come first and are stored
    whole, as are rows that repeat a page_id with its contents, if the first is.  Other columns
    do not matter.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    starts = _shard_starts(pages, tables)

    @F.arrow_udf("int")
    def shard(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(starts, ids.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False), side="right").astype("int32"))

    blank = F.lit(None)
    notes = _revisits(pages).select("page_id", "digest", "refers_to", blank.cast("string").alias("url"), blank.cast("binary").alias("payload"))
    records = pages.select("page_id", blank.cast("string").alias("digest"), blank.cast("long").alias("refers_to"), "url", "payload")
    rows = notes.union(records).select(shard("page_id").alias("shard"), "*")
    order = ["shard", "page_id", F.col("digest").desc_nulls_last(), "url", "payload"]
    spread = rows.repartitionByRange(len(starts) + 1, "shard").sortWithinPartitions(*order)
    return publish(spread.mapInArrow(_write(folder, file_bytes), MANIFEST), folder, tables)


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """A row per page record: page_id, payload_bytes, payload_digest, record_type and refers_to.

    Contents that are stored whole are checked against their digest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                found = []
                for fields, block in read_records(f"{folder}/{name}"):
                    if fields["WARC-Type"] == "warcinfo":
                        continue
                    head, _, payload = block.partition(b"\r\n\r\n")
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    if fields["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{name}: the contents of {fields['WARC-Record-ID']} are damaged")
                    page, first = fields.get("Page-ID"), fields.get("Refers-To-Page-ID")
                    length = int(head.rpartition(b"Content-Length: ")[2])
                    found.append((page and int(page), length, digest, fields["WARC-Type"], first and int(first)))
                types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return manifest.select("file").repartitionByRange(max(1, manifest.count()), "file").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives in a new folder of the shared checkpoint folder and read them back."""
    out = fresh_folder(spark, "archives")
    return read_archives(write_archives(spark.read.parquet(f"{folder}/pages.parquet"), out, StepTables(spark, "archive-manifest")), out)
