"""Shards by virtual slots, on rows made up for the tests."""

import zlib

from biaslens.llm.shards import balanced_map, latest_map, rebalance, record_slots, sharded_records, slot_sizes
from biaslens.llm.tables import fresh_folder


def _loads(sizes, slot_map):
    loads = {}
    for row in sizes.join(slot_map, "slot").collect():
        loads[row.shard] = loads.get(row.shard, 0) + row.bytes
    return loads


def test_records_fill_shards_evenly_and_without_gaps(spark):
    texts = ["é" * (i % 97) for i in range(3_000)] + [None, "", "x" * 20_000, None]
    ids = [*range(3_003), None]
    docs = spark.createDataFrame([(i, t, 9, 9) for i, t in zip(ids, texts)], "doc_id long, text string, slot int, size int")
    rows = sharded_records(docs, 8, fresh_folder(spark, "map"), n_slots=512).collect()
    assert sorted(r.doc_id for r in rows if r.doc_id is not None) == list(range(3_003)) and len(rows) == len(texts)
    loads = [sum(r["size"] for r in rows if r.shard == s) for s in range(8)]
    assert max(loads) - min(loads) <= 0.01 * sum(loads)
    for shard in range(8):
        assert sorted(r.place for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    for r in rows:
        text = (texts[r.doc_id] if r.doc_id is not None else None) or ""
        assert (r["size"], r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a")] * 5 + [(2, "b")], "doc_id long, text string")
    rows = sharded_records(docs, 3, fresh_folder(spark, "map")).collect()
    assert len({(r.shard, r.place) for r in rows}) == 6
    assert sharded_records(docs.limit(0), 3, fresh_folder(spark, "map")).count() == 0


def test_rebalancing_moves_few_bytes_and_keeps_versions(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "repeat('w', cast(id % 50 as int)) as text")
    sizes = slot_sizes(record_slots(docs)).cache()
    folder = fresh_folder(spark, "map")
    first = {r.slot: r.shard for r in rebalance(sizes, 8, folder).collect()}
    same = {r.slot: r.shard for r in rebalance(sizes, 8, folder).collect()}
    assert same == first
    grown = {r.slot: r.shard for r in rebalance(sizes, 9, folder).collect()}
    # The new shard needs a ninth of all bytes; hardly more than that may move.
    size = {r.slot: r.bytes for r in sizes.collect()}
    moved = {s: size[s] for s in first if grown[s] != first[s]}
    assert sum(moved.values()) < 0.13 * sum(size.values())
    assert sum(n for s, n in moved.items() if grown[s] == 8) > 0.8 * sum(moved.values())
    current, version = latest_map(spark, folder)
    assert version == 3
    loads = _loads(sizes, balanced_map(sizes, 4, current))
    assert set(loads) == {0, 1, 2, 3} and max(loads.values()) <= 1.02 * min(loads.values())
