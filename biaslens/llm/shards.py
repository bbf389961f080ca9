"""Shards of near equal size by fixed virtual slots.

A record's slot is a hash of its id.  The number of slots is fixed, in the
thousands, so a record keeps its slot when the number of shards or the table
changes.  Bytes are summed per slot, and a small table says which shard holds
each slot.  That table has versions: rebalancing edits the last one and moves
only the slots that no longer fit where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biaslens.llm.tables import StepTables, fresh_folder

# Slots of a table; bounds the slot map, and with it what is broadcast and what one task places.
SLOTS = 4096
SHARDS = 8
# A shard may outgrow the average by this share before slots leave it.
SLACK = 0.01


def record_slots(docs: DataFrame, n_slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32`` and ``slot`` of each record.

    A null text counts as empty.  A record without an id is placed by its text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    slim = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text_crc32")))
    return slim.withColumn("slot", F.pmod(key, F.lit(n_slots)).cast("int"))


def slot_sizes(records: DataFrame) -> DataFrame:
    """``slot``, ``bytes`` and ``rows`` of every slot that holds a record."""
    return records.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def _place(sizes: DataFrame, loads: DataFrame, n_shards: int) -> DataFrame:
    """Give slots, largest first, to the shard that is lightest at that moment."""
    shards = F.sequence(F.lit(0), F.lit(n_shards - 1))
    waiting = sizes.agg(F.sort_array(F.collect_list(F.struct("bytes", "slot")), asc=False).alias("waiting"))
    held = loads.agg(F.map_from_entries(F.collect_list(F.struct("shard", "load"))).alias("held"))
    start = F.transform(shards, lambda s: F.coalesce(F.try_element_at("held", s), F.lit(0)).cast("long"))

    def add(state, slot):
        lightest = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        grown = F.transform(state["loads"], lambda load, i: F.when(i == lightest, load + slot["bytes"]).otherwise(load))
        return F.struct(grown.alias("loads"), F.concat(state["shards"], F.array(lightest)).alias("shards"))

    nothing = F.struct(start.alias("loads"), F.array().cast("array<int>").alias("shards"))
    placed = waiting.join(held).select("waiting", F.aggregate("waiting", nothing, add, lambda state: state["shards"]).alias("shards"))
    pairs = placed.select(F.explode(F.arrays_zip("waiting", "shards")).alias("pair"))
    return pairs.select("pair.waiting.slot", F.col("pair.shards").alias("shard"))


def balanced_map(sizes: DataFrame, n_shards: int, current: DataFrame | None = None, slack: float = SLACK) -> DataFrame:
    """The shard of every slot (``slot``, ``shard``), so that the shards' bytes are near equal.

    Slots of ``current`` stay in their shard as long as it holds at most ``1 + slack``
    times the average; the others move to the lightest shards.  Shards numbered
    ``n_shards`` or more are emptied.
    """
    if current is None:
        return _place(sizes, sizes.select(F.lit(0).alias("shard"), F.lit(0).alias("load")).limit(0), n_shards)
    limit = sizes.agg((F.sum("bytes") / n_shards * (1 + slack)).alias("limit"))
    filled = Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot").rowsBetween(Window.unboundedPreceding, 0)
    known = sizes.join(current.select("slot", "shard"), "slot", "left").join(limit)
    stays = F.col("shard").isNotNull() & (F.col("shard") < n_shards) & (F.sum("bytes").over(filled) <= F.col("limit"))
    known = known.withColumn("stays", stays)
    kept = known.where("stays").select("slot", "shard", "bytes")
    loads = kept.groupBy("shard").agg(F.sum("bytes").alias("load"))
    return kept.select("slot", "shard").union(_place(known.where("not stays"), loads, n_shards))


def latest_map(spark: SparkSession, folder: str) -> tuple[DataFrame | None, int]:
    """The last version of the slot map in ``folder`` and its number; None and 0 if there is none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None, 0
    versions = spark.read.schema("slot int, shard int, version int").parquet(folder)
    last = versions.agg(F.max("version")).first()[0]
    return (versions.where(F.col("version") == last).select("slot", "shard"), last) if last else (None, 0)


def rebalance(sizes: DataFrame, n_shards: int, folder: str, slack: float = SLACK) -> DataFrame:
    """Edit the slot map in ``folder`` for these slot sizes, store it as the next version and return it."""
    spark = sizes.sparkSession
    current, version = latest_map(spark, folder)
    edited = balanced_map(sizes, n_shards, current, slack)
    edited.select("slot", "shard", F.lit(version + 1).alias("version")).write.partitionBy("version").mode("append").parquet(folder)
    stored, _ = latest_map(spark, folder)
    return edited if stored is None else stored


def sharded_records(docs: DataFrame, n_shards: int, folder: str, n_slots: int = SLOTS) -> DataFrame:
    """Each record's shard and its place there.

    Reads ``doc_id`` and ``text``; other columns do not matter.  The slot map is kept in
    ``folder``.  Returns ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``place`` (0, 1, 2 ...
    within the shard, by slot and id) and ``slot``.  Repeated rows each count and have a place
    of their own; an empty table gives an empty result.
    """
    records = StepTables(docs.sparkSession, "shards").write(record_slots(docs, n_slots), "records")
    sizes = slot_sizes(records)
    # At most n_slots rows.
    slots = sizes.join(F.broadcast(rebalance(sizes, n_shards, folder)), "slot")
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select("slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("slot").orderBy("doc_id", "text_crc32", "size"))
    placed = records.withColumn("within", within).join(F.broadcast(slots), "slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("within") - 1).alias("place"), "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near equal bytes; ``slot`` is a document's place in its shard."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    placed = sharded_records(docs, SHARDS, fresh_folder(spark, "slot-map"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), F.col("slot").alias("virtual_slot"),
    )
