"""Near-duplicate vectors by an inverted file with product-quantised residuals.

The index is fitted on a bounded sample and holds every vector.  A vector lies in the list
of its nearest centre; what is left of it is kept as one code per subspace.  A list is passed
over only where geometry rules out a link: its members are no nearer to another centre than
to their own, so a vector too far on the other side of the plane between the two centres
can't be near any of them.  In the other lists, tables of distances between the vector and
all codes rule out further members, and the rest are compared by their exact cosine.  No link
is lost, however many lists a group of near vectors spans.

Equal vectors are compared as one.  Lists are packed into blocks of bounded size, large ones
cut apart, and a task compares two blocks.  Tasks return numbers of links and a spanning
forest, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biaslens.llm.components import components
from biaslens.llm.near_duplicates import _forest
from biaslens.llm.tables import StepTables

# Vectors that the index is fitted on, at most about this many, and fewer if they take up more bytes.
SAMPLE = 50_000
SAMPLE_BYTES = 64_000_000
LIST_VECTORS = 250
MOST_LISTS = 4_096
SUBSPACES = 8
CODES = 64
# Vectors of a block take up at most so many bytes; few vectors still make about LEAST_BLOCKS.
BLOCK_BYTES = 16_000_000
LEAST_BLOCKS = 8
# Rows and columns of the matrices in which a task compares vectors.
TILE = 2_048
# Distances between vectors and centres that are held at once.
DISTANCES = 1 << 20

_INDEXED = "vec_id long, copies long, vec binary, list int, codes binary, error double"


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each vector; the memory does not grow with their numbers."""
    squares, step = (centres**2).sum(axis=1), max(1, DISTANCES // len(centres))
    own = [(squares - 2 * x[i : i + step] @ centres.T).argmin(axis=1) for i in range(0, len(x), step)]
    return np.concatenate(own) if own else np.empty(0, int)


def _centres(x: np.ndarray, n: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """k-means; centres without vectors stay where they are."""
    centres = x[rng.choice(len(x), min(n, len(x)), replace=False)]
    for _ in range(rounds):
        own = _nearest(x, centres)
        order = np.argsort(own, kind="stable")
        found, first = np.unique(own[order], return_index=True)
        centres[found] = np.add.reduceat(x[order], first) / np.diff(np.append(first, len(x)))[:, None]
    return centres


@dataclass
class VectorIndex:
    centres: np.ndarray
    books: list[np.ndarray]

    @staticmethod
    def fit(x: np.ndarray, n_lists: int) -> VectorIndex:
        rng = np.random.default_rng(7)
        centres = _centres(x, n_lists, rng)
        rest = x - centres[_nearest(x, centres)]
        return VectorIndex(centres, [_centres(part, CODES, rng) for part in np.array_split(rest, SUBSPACES, axis=1) if part.shape[1]])

    def _parts(self, x: np.ndarray) -> list[np.ndarray]:
        return np.split(x, np.cumsum([b.shape[1] for b in self.books])[:-1], axis=1)

    def encode(self, x: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of vectors in their lists, and how far each is from what its codes say."""
        rest = self._parts(x - self.centres[own])
        codes = np.stack([_nearest(part, book) for part, book in zip(rest, self.books, strict=True)], axis=1)
        off = sum(((part - book[code]) ** 2).sum(axis=1) for part, book, code in zip(rest, self.books, codes.T, strict=True))
        return codes.astype(np.uint8), np.sqrt(off)

    def searched(self, queries: np.ndarray, own: np.ndarray, reach: float) -> np.ndarray:
        """Which lists can hold a vector within ``reach`` of each query; ``own`` are the queries' lists."""
        squares = (self.centres**2).sum(axis=1)
        farther = squares - 2 * queries @ self.centres.T
        farther -= np.take_along_axis(farther, own[:, None], 1)
        asked, at = np.unique(own, return_inverse=True)
        apart = (squares[asked][:, None] + squares - 2 * self.centres[asked] @ self.centres.T)[at]
        return farther <= 2 * reach * np.sqrt(np.maximum(apart, 0)) + 1e-6

    def distances(self, queries: np.ndarray, number: int, codes: np.ndarray) -> np.ndarray:
        """Squared distance of what each member's codes say to each query, from one table per subspace."""
        total = np.zeros((len(codes), len(queries)), np.float32)
        for part, book, code in zip(self._parts(queries - self.centres[number]), self.books, codes.T, strict=True):
            table = (book**2).sum(axis=1)[:, None] + (part**2).sum(axis=1) - 2 * book @ part.T
            total += table.astype(np.float32)[code]
        return total


def _unit(vectors: np.ndarray) -> np.ndarray:
    # A power of two brings the largest value near 1, so that no square overflows or vanishes.
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _stack(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.stack([np.frombuffer(x, "<f8") for x in column.to_pylist()])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors that can be compared, as bytes with their digest; the others without."""
    for batch in batches:
        data = []
        for vector in batch.column(1).to_pylist():
            x = np.array([], "<f8") if not vector or None in vector else np.array(vector, "<f8") + 0.0
            data.append(x.tobytes() if len(x) and np.isfinite(x).all() and x.any() else None)
        digests = [x and hashlib.blake2b(x, digest_size=16).digest() for x in data]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary()), pa.array(data, pa.binary())], ["vec_id", "digest", "vec"])


def _blocks(sizes: dict[int, int], most: int) -> list[tuple[int, int]]:
    """First and last list of each block; a list of more than ``most`` vectors has several blocks of its own."""
    blocks, room = [], 0
    for number, size in sorted(sizes.items()):
        if size > most:
            blocks += [(number, number)] * -(-size // most)
            room = 0
        elif size > room:
            blocks.append((number, number))
            room = most - size
        else:
            blocks[-1] = (blocks[-1][0], number)
            room -= size
    return blocks


def _compare(index: VectorIndex, cosine: float, reach: float):
    def run(group: pa.Table) -> pa.Table:
        member = group.column("member").to_numpy()
        ids, copies, lists = (group.column(c).to_numpy() for c in ("vec_id", "copies", "list"))
        x = _unit(_stack(group.column("vec")))
        codes = np.stack([np.frombuffer(c, np.uint8) for c in group.column("codes").to_pylist()])
        # The distances are single precision, hence the margin.
        limit = (reach + group.column("error").to_numpy()) ** 2 + 1e-4
        within = group.column("low")[0] == group.column("high")[0]
        members = np.flatnonzero(member)
        members = members[np.argsort(lists[members], kind="stable")]
        queries = members if within else np.flatnonzero(~member)
        cuts = np.flatnonzero(np.diff(lists[members])) + 1
        tiles = [own[i : i + TILE] for own in np.split(members, cuts) for i in range(0, len(own), TILE)] if len(queries) else []
        others, links = np.zeros(len(x)), np.empty((2, 0), int)
        for low in range(0, len(queries), TILE):
            some = queries[low : low + TILE]
            searched = index.searched(x[some], lists[some], reach)
            found = [links]
            for own in tiles:
                number = lists[own[0]]
                asked = some[searched[:, number]]
                maybe = index.distances(x[asked], number, codes[own]) <= limit[own][:, None]
                a, b = own[maybe.any(axis=1)], asked[maybe.any(axis=0)]
                near = (x[a] @ x[b].T >= cosine) & (a[:, None] != b)
                m, q = np.nonzero(near)
                if not len(m):
                    continue
                others[b] += np.bincount(q, copies[a][m], len(b))
                if not within:
                    others[a] += np.bincount(m, copies[b][q], len(a))
                # A query's first partner stands for the query, so that large groups leave few links.
                first = near.argmax(axis=0)
                pairs = np.unique(first[q] * len(a) + m)
                found += [np.stack([a[first[q]], b[q]])[:, np.unique(q, return_index=True)[1]], a[np.stack([pairs // len(a), pairs % len(a)])]]
            links = np.array(_forest(np.arange(len(x)), *np.concatenate(found, axis=1)), int).reshape(-1, 2).T
        counted = np.flatnonzero(others)
        none = [None] * max(len(counted), links.shape[1])
        a = pa.array(np.concatenate([ids[counted], ids[links[0]]]))
        b = pa.array([*none[: len(counted)], *ids[links[1]].tolist()], pa.int64())
        n = pa.array([*others[counted].astype(int).tolist(), *none[: links.shape[1]]], pa.int64())
        return pa.table({"a": a, "b": b, "n": n})

    return run


def _pairs_of_blocks(indexed: DataFrame, index: VectorIndex, width: int, n: int, reach: float) -> DataFrame:
    """Each vector once for every pair of blocks in which it is compared."""
    # At most MOST_LISTS rows.
    sizes = {r["list"]: r["count"] for r in indexed.groupBy("list").count().collect()}
    blocks = _blocks(sizes, max(1, min(BLOCK_BYTES // width, -(-n // LEAST_BLOCKS))))
    first = {number: k for k, (low, high) in reversed(list(enumerate(blocks))) for number in range(low, high + 1)}
    parts = {number: blocks.count((number, number)) or 1 for number in sizes}

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), TILE):
                part = batch.slice(low, TILE)
                lists = part.column(3).to_numpy()
                searched = index.searched(_unit(_stack(part.column(2))), lists, reach)
                asked = np.stack([searched[:, a : b + 1].any(axis=1) for a, b in blocks], axis=1)
                own = [first[i] + k % parts[i] for i, k in zip(lists.tolist(), part.column(6).to_pylist(), strict=True)]
                earlier = [np.flatnonzero(row[:k]).astype("int32") for row, k in zip(asked, own, strict=True)]
                columns = [*part.columns[:6], pa.array(own, pa.int32()), pa.array(earlier, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names[:6], "block", "earlier"])

    spread = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)).alias("spread")
    placed = indexed.select("*", spread).mapInArrow(ask, f"{_INDEXED}, block int, earlier array<int>")

    def pair(low, high, member: bool):
        return F.struct(low.alias("low"), high.alias("high"), F.lit(member).alias("member"))

    as_member = F.transform(F.sequence("block", F.lit(len(blocks) - 1)), lambda k: pair(F.col("block"), k, True))
    as_query = F.transform("earlier", lambda k: pair(k, F.col("block"), False))
    return placed.withColumn("pair", F.explode(F.concat(as_member, as_query))).select("pair.*", *indexed.columns)


def _links(unique: DataFrame, width: int, n: int, cosine: float, tables: StepTables) -> DataFrame:
    """Numbers of links and a spanning forest of ``n`` different vectors that take up ``width`` bytes each."""
    order = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000))
    most = min(SAMPLE, SAMPLE_BYTES // width)
    sample = unique.where(order < int(1_000_000 * min(1.0, most / n)) + 1).select("vec").orderBy("vec").toArrow()
    index = VectorIndex.fit(_unit(_stack(sample.column("vec"))), max(1, min(n // LIST_VECTORS, MOST_LISTS)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 4096):
                part = batch.slice(low, 4096)
                x = _unit(_stack(part.column(2)))
                lists = _nearest(x, index.centres)
                codes, error = index.encode(x, lists)
                columns = [*part.columns, pa.array(lists.astype("int32")), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "copies", "vec", "list", "codes", "error"])

    indexed = tables.write(unique.mapInArrow(place, _INDEXED), "indexed")
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-6
    found = _pairs_of_blocks(indexed, index, width, n, reach).groupBy("low", "high").applyInArrow(_compare(index, cosine, reach), "a long, b long, n long")
    return tables.write(found, "links")


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is ``cosine`` or more.

    Reads ``vec_id`` (long, unique) and ``embedding`` (array of numbers).  Returns ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest vec_id that links
    reach) and ``kept`` (it is that vector).  Vectors that are null, empty, zero or hold null or
    non-finite numbers link with nothing; the others link with those of their own length.
    """
    spark = vectors.sparkSession
    tables = StepTables(spark, "near-vectors")
    raw = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    raw = tables.write(raw.mapInArrow(_digests, "vec_id long, digest binary, vec binary"), "vectors")
    usable = F.col("vec").isNotNull()
    same = raw.where(usable).groupBy("digest").agg(F.min("vec_id").alias("same_as"), F.count("*").alias("copies"))
    members = tables.write(raw.where(usable).join(same, "digest").select("vec_id", "same_as", "copies", F.when(F.col("vec_id") == F.col("same_as"), F.col("vec")).alias("vec")), "members")
    unique = members.where("vec is not null").select("vec_id", "copies", "vec")
    # One row per length of vectors, of which a table has few.
    widths = [tuple(row) for row in unique.groupBy(F.length("vec").alias("width")).count().orderBy("width").collect()]
    if not widths:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    found = reduce(DataFrame.union, [_links(unique.where(F.length("vec") == width), width, count, cosine, tables) for width, count in widths])
    groups = components(found.where("b is not null").select("a", "b"), tables).withColumnRenamed("node", "same_as")
    counts = found.where("n is not null").groupBy(F.col("a").alias("same_as")).agg(F.sum("n").alias("others"))
    linked = members.drop("vec").join(counts, "same_as", "left").join(groups, "same_as", "left")
    linked = linked.select("vec_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "same_as").alias("component_id"))
    alone = raw.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
