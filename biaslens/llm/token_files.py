"""Token ids in binary files of compressed byte planes.

A file holds the ids of whole documents in order, cut into blocks of BLOCK_IDS.  Each
block is transposed into four planes (all first bytes of the little-endian 32-bit ids,
then all second bytes, ...), and each plane is compressed with zstandard.  The file ends
with an index: where each plane lies, and the id and length of each document.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biaslens.llm.files import MANIFEST, FileRoller, publish, store
from biaslens.llm.tables import StepTables, fresh_folder
from biaslens.llm.words import text_buffers

BLOCK_IDS = 65_536
# A file is closed after the document that takes it past so many bytes.
FILE_BYTES = 256 << 20
END_ID = 1
# Pieces of text whose ids a worker process remembers, and texts that are looked up at once.
REMEMBERED = 600_000
TEXTS_AT_ONCE = 256

# A-Z in lower case and line ends as blanks: the tokenizer takes both alike.
_FOLD = bytes(32 if i in (9, 10, 13) else i + 32 if 65 <= i <= 90 else i for i in range(256))


class WordEncoder:
    """Token ids of texts under a tokenizer that lowers case and never joins text across white space.

    Under such a tokenizer a text's ids are those of its parts between blanks, one after
    the other, so each distinct part is encoded once.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {b"": b""}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        parts = [text.translate(_FOLD).split(b" ") for text in texts]
        if len(self.known) > REMEMBERED:
            # What came first is what comes most often.
            self.known = dict(islice(self.known.items(), REMEMBERED // 2))
        new = set().union(*parts).difference(self.known)
        # A mark after a letter is a token of its own, so the word before it is looked up alone.
        marked = {x for x in new if x[-1:] in (b",", b".") and x[-2:-1].isalpha()}
        plain = list((new - marked).union(x[:-1] for x in marked).union((b",", b".")).difference(self.known))
        found = self.tokenizer.encode_batch_fast([x.decode("utf-8", "replace") for x in plain], add_special_tokens=False)
        self.known.update((x, struct.pack(f"<{len(e.ids)}I", *e.ids)) for x, e in zip(plain, found, strict=True))
        self.known.update((x, self.known[x[:-1]] + self.known[x[-1:]]) for x in marked)
        return [b"".join(map(self.known.__getitem__, part)) for part in parts]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """The encoder of this worker process: its tasks share what it remembers."""
    return WordEncoder(definition)


def pack_block(ids: np.ndarray, compress) -> list[bytes]:
    """The four compressed byte planes of a block of ids."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return [compress(plane.tobytes()) for plane in planes]


def unpack_block(planes: list[bytes], decompress) -> np.ndarray:
    return np.ascontiguousarray(np.stack([np.frombuffer(decompress(p), np.uint8) for p in planes]).T).view("<u4").ravel()


class _TokenFile:
    """Cuts the ids of documents into blocks and ends the file with its index."""

    def __init__(self, roller: FileRoller):
        self.roller, self.compress = roller, zstandard.ZstdCompressor(level=1).compress
        self.begin()

    def begin(self) -> None:
        self.waiting, self.n_waiting = [], 0
        self.planes: list[list[int]] = []
        self.docs: list[int | None] = []
        self.lengths: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self.waiting.append(ids)
        self.n_waiting += len(ids) // 4
        if self.n_waiting >= BLOCK_IDS:
            self.flush(whole=True)
        if self.roller.size >= FILE_BYTES:
            self.end()

    def flush(self, whole: bool) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<u4")
        stop = len(ids) - len(ids) % BLOCK_IDS if whole else len(ids)
        for low in range(0, stop, BLOCK_IDS):
            block = ids[low : min(low + BLOCK_IDS, stop)]
            planes = pack_block(block, self.compress)
            self.roller.write(b"".join(planes), items=len(block))
            self.planes.append([len(p) for p in planes])
        self.waiting, self.n_waiting = [ids[stop:].tobytes()], len(ids) - stop

    def end(self) -> None:
        if self.docs:
            self.flush(whole=False)
            index = self.compress(json.dumps({"planes": self.planes, "docs": self.docs, "lengths": self.lengths}).encode())
            self.roller.write(index + struct.pack("<Q", len(index)), records=len(self.docs))
            self.roller.close()
        self.begin()


def read_token_file(path: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Each document of a file: its id, the number of ids before it in the file, and its ids."""
    files, path = store(path)
    decompress = zstandard.ZstdDecompressor().decompress
    size = files.get_file_info(path).size
    with files.open_input_file(path) as file:
        file.seek(size - 8)
        (length,) = struct.unpack("<Q", file.read(8))
        file.seek(size - 8 - length)
        index = json.loads(decompress(file.read(length)))
        file.seek(0)
        left, start = np.empty(0, "<u4"), 0
        blocks = iter(index["planes"])
        for doc_id, n in zip(index["docs"], index["lengths"], strict=True):
            parts = [left]
            while sum(map(len, parts)) < n:
                parts.append(unpack_block([file.read(x) for x in next(blocks)], decompress))
            left = np.concatenate(parts) if len(parts) > 1 else left
            yield doc_id, start, left[:n]
            left, start = left[n:], start + n


def _write(folder: str, definition: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, roller = _encoder(definition), FileRoller(folder, ".ids")
        file, end = _TokenFile(roller), struct.pack("<I", END_ID)
        for batch in batches:
            offsets, raw = text_buffers(batch.column(1))
            docs, offsets = batch.column(0).to_pylist(), offsets.tolist()
            for low in range(0, len(docs), TEXTS_AT_ONCE):
                part = range(low, min(low + TEXTS_AT_ONCE, len(docs)))
                for i, ids in zip(part, encoder.encode([raw[offsets[i] : offsets[i + 1]].tobytes() for i in part]), strict=True):
                    file.add(docs[i], ids + end)
        file.end()
        yield roller.manifest()

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, tables: StepTables) -> DataFrame:
    """Encode the texts and write their ids to ``folder`` in ascending doc_id order.

    Each document ends with END_ID.  Null texts count as empty, a null doc_id comes first, and
    rows that repeat a doc_id are written one after the other.  Returns the manifest: a row per
    file with ``start``, the number of ids in the files before it.  Other columns do not matter.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    manifest = publish(ordered.mapInArrow(_write(folder, definition), MANIFEST), folder, tables)
    before = Window.orderBy("section", "number").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("n_items").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Each document of the files: ``doc_id``, ``start``, ``n_tokens`` and the checksum ``ids_crc32`` of its ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [(d, row["start"] + at, len(ids), zlib.crc32(ids.tobytes())) for d, at, ids in read_token_file(f"{folder}/{row['file']}")]
                columns = [pa.array(x, pa.int64()) for x in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = manifest.select("file", "start").repartitionByRange(max(1, manifest.count()), "file")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_ids(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the ids of all documents to a new folder of the shared checkpoint folder and read them back."""
    spark = docs.sparkSession
    folder = fresh_folder(spark, "token-files")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(docs, folder, tokenizer_file, StepTables(spark, "token-manifest")), folder)


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the token files of the whole corpus."""
    return token_ids(spark.read.parquet(f"{folder}/documents.parquet"))
