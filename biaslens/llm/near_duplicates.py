"""Near-duplicate documents by one-permutation MinHash and exact confirmation.

1. One pass over the texts gives each document's number of distinct shingles, a
   digest of the set and its band keys.  Equal sets are compared as one.
2. Documents that share a band key get a link to the smallest id of that bucket, so
   a bucket of n documents gives n - 1 candidates and not n * n / 2.
3. Candidates that hang together form a cluster.  Inside a cluster all pairs are
   compared on their full shingle sets, in blocks of bounded size that many tasks
   share; a block returns a spanning forest of its links, never all pairs.
4. The components of those links are the groups of near-duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biaslens.llm.components import components
from biaslens.llm.signatures import band_count, band_keys
from biaslens.llm.tables import StepTables
from biaslens.llm.words import shingles, word_hashes

# Shingles compared in one task, for each of the two blocks; a document counts for DOCUMENT_COST more.
BLOCK_SHINGLES = 2_500_000
DOCUMENT_COST = 1_000
# Columns of the incidence matrix that are multiplied at once.
SLICE = 8_192

_SKETCH = "doc_id long, n_shingles long, set_digest binary, bands array<long>"


def _sketches(size: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, keys = [], [], []
            for words in word_hashes(batch.column(1)):
                found = np.unique(shingles(words, size))
                counts.append(len(found))
                digests.append(hashlib.blake2b(found, digest_size=16).digest() if len(found) else None)
                keys.append(band_keys(found, bands).view(np.int64) if len(found) else None)
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_digest", "bands"])

    return run


def _shared(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the sets numbered ``left`` with those numbered ``right``."""
    sizes = np.array([len(s) for s in sets])
    _, term, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = uses[term] > 1
    number = np.cumsum(uses > 1) - 1
    term, owner = number[term[common]], owner[common]
    order = np.argsort(term, kind="stable")
    term, owner = term[order], owner[order]
    total = np.zeros((len(left), len(right)), dtype=np.float64)
    for low in range(0, int(term[-1]) + 1 if len(term) else 0, SLICE):
        part = slice(*np.searchsorted(term, [low, low + SLICE]))
        has = np.zeros((len(sets), SLICE), dtype=np.float32)
        has[owner[part], term[part] - low] = 1
        total += has[left] @ has[right].T
    return total


def _forest(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """The links ids[left[i]] - ids[right[i]] that connect something not yet connected."""
    parent = list(range(len(ids)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for a, b in zip(left.tolist(), right.tolist(), strict=True):
        x, y = root(a), root(b)
        if x != y:
            parent[x] = y
            kept.append((int(ids[a]), int(ids[b])))
    return kept


def _confirm(size: int, percent: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        texts = group.column("text").combine_chunks()
        sets = [np.unique(shingles(words, size)) for words in word_hashes(texts)]
        ids, block = group.column("doc_id").to_numpy(), group.column("block").to_numpy()
        first, second = group.column("first")[0].as_py(), group.column("second")[0].as_py()
        left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
        links: list[tuple[int, int]] = []
        if len(left) and len(right):
            shared = _shared(sets, left, right)
            sizes = np.array([len(s) for s in sets])
            union = sizes[left][:, None] + sizes[right][None, :] - shared
            a, b = np.nonzero(100 * shared >= percent * union)
            links = _forest(ids, left[a], right[b])
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return run


def _candidates(members: DataFrame) -> DataFrame:
    """A link from each document to the smallest id in each of its buckets."""
    keys = members.where("bands is not null").select("doc_id", F.explode("bands").alias("bucket"))
    center = F.min("doc_id").over(Window.partitionBy("bucket"))
    return keys.select("doc_id", center.alias("center")).where("doc_id != center")


def _blocks(clusters: DataFrame, members: DataFrame) -> DataFrame:
    """For each clustered document the block pairs in which it is compared."""
    sized = clusters.join(members.where("bands is not null").select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    cost = F.sum(F.col("n_shingles") + DOCUMENT_COST)
    blocks = sized.groupBy("component").agg(F.ceil(cost / BLOCK_SHINGLES).cast("int").alias("n_blocks"))
    placed = clusters.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    pairs = placed.select(F.col("node").alias("doc_id"), "component", "block", other.alias("other"))
    return pairs.select("doc_id", "component", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Reads ``doc_id`` (long) and ``text``; other columns do not matter.  Words are runs of
    characters other than ASCII white space, A-Z in lower case; a text with fewer than
    ``shingle_words`` words is one shingle.  Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id that links reach) and ``kept`` (it is that document).
    Documents without words link with nothing.  Rows that repeat a doc_id are one document if
    their texts agree; of different texts under one id each is compared, and their groups join.
    Rows with a null doc_id are not compared: their component is null and they are kept.
    """
    tables = StepTables(docs.sparkSession, "near-duplicates")
    sketches = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = tables.write(sketches.mapInArrow(_sketches(shingle_words, band_count(percent / 100)), _SKETCH), "sketches")
    same = sketches.where("doc_id is not null and set_digest is not null").groupBy("set_digest").agg(F.min("doc_id").alias("same_as"))
    bands = F.when(F.col("doc_id") == F.col("same_as"), F.col("bands"))
    members = tables.write(sketches.join(same, "set_digest", "left").select("doc_id", "n_shingles", "same_as", bands.alias("bands")), "members")
    tables.discard(sketches)

    clusters = tables.write(components(_candidates(members), tables), "clusters")
    blocks = _blocks(clusters, members)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(blocks, "doc_id")
    confirmed = texts.groupBy("component", "first", "second").applyInArrow(_confirm(shingle_words, percent), "a long, b long")
    # Different texts under one id: that document belongs to the groups of all of them.
    variants = members.groupBy("doc_id").agg(F.min("same_as").alias("low"), F.max("same_as").alias("high")).where("low < high")
    joined = members.join(variants, "doc_id").select("low", "same_as")
    groups = components(confirmed.union(joined), tables).withColumnRenamed("node", "same_as")
    found = F.coalesce("component", "same_as", "doc_id")
    labelled = members.drop("bands").join(groups, "same_as", "left").select("doc_id", "n_shingles", found.alias("component_id"))
    return labelled.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents but for those that repeat an earlier one; one row stays of each group.

    Rows with a null doc_id stay.  The columns stay as they are.
    """
    tables = StepTables(docs.sparkSession, "deduplication")
    groups = tables.write(near_duplicates(docs, shingle_words, percent), "groups")
    kept = docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, over all documents."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=3, percent=85)
