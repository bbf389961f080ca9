"""Streaming jobs over small drops the tests land themselves: exactly once across restarts and replays."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from biaslens.streaming import drops as sd
from biaslens.streaming.batches import BatchLog, latest_per_key

# Made-up drop lines for the tests: valid ratings, a repeat, bad fields and a late row.
FIRST_DROP = [
    (1, "d1.dat", 1, "1::10::4.0::1000000000"),
    (2, "d1.dat", 2, "2::10::3.5::1000086400"),
    (3, "d1.dat", 3, "2::10::3.5::1000086400"),
    (4, "d1.dat", 4, "3::11::6::1000000000"),
    (5, "d1.dat", 5, "not a rating"),
]
SECOND_DROP = [
    (6, "d2.dat", 1, "4::11::5.0::1000172800\r"),
    (7, "d2.dat", 2, "5::10::1.0::900000000"),
    (8, "d2.dat", 3, ""),
]


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="biaslens-stream-")


def _land(spark, root, name, rows):
    spark.createDataFrame(rows, sd.LINE_SCHEMA).write.parquet(os.path.join(root, "landing", name))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_batch_log_counts_a_replayed_batch_once(spark, folder):
    schema = sd.MOVIE_STATS_SCHEMA
    log = BatchLog(os.path.join(folder, "log"), schema)
    batch = spark.createDataFrame([(1, 2, 7.0), (2, 1, 3.0)], schema)
    log.append(batch, 0)
    log.append(batch, 0)
    log.append(spark.createDataFrame([(1, 3, 10.0)], schema), 1)
    # An attempt that wrote rows but died before committing them.
    spark.createDataFrame([(9, 1, 1.0, 2, "dead")], "movieId BIGINT, n BIGINT, total DOUBLE, batch_id BIGINT, attempt STRING") \
        .write.mode("append").parquet(log.rows_path)
    assert log.read(spark).count() == 3
    latest = {r["movieId"]: (r["n"], r["total"]) for r in latest_per_key(log, spark, ["movieId"]).collect()}
    assert latest == {1: (3, 10.0), 2: (1, 3.0)}


def test_ingest_survives_restarts_without_duplicates(spark, folder):
    landing, table, ckpt = (os.path.join(folder, p) for p in ("landing", "table", "ckpt"))
    _land(spark, folder, "a", FIRST_DROP)
    _run(sd.ingest_ratings(sd.line_stream(spark, landing), table, ckpt))
    _land(spark, folder, "b", SECOND_DROP)
    _run(sd.ingest_ratings(sd.line_stream(spark, landing), table, ckpt))
    _run(sd.ingest_ratings(sd.line_stream(spark, landing), table, ckpt))
    got = sorted(tuple(r) for r in sd.ingested_ratings(spark, table).collect())
    assert got == [
        (1, 1, 10, 4.0, 1000000000),
        (2, 2, 10, 3.5, 1000086400),
        (3, 2, 10, 3.5, 1000086400),
        (6, 4, 11, 5.0, 1000172800),
        (7, 5, 10, 1.0, 900000000),
    ]
    bad = {r["line_id"]: r["reason"] for r in sd.quarantined_ratings(spark, table).collect()}
    assert bad == {4: "rating_out_of_range", 5: "field_count", 8: "empty"}


def test_running_aggregates_count_late_rows(spark, folder):
    landing = os.path.join(folder, "landing")
    _land(spark, folder, "a", FIRST_DROP)
    stats, days = os.path.join(folder, "stats"), os.path.join(folder, "days")
    _run(sd.movie_stats(sd.line_stream(spark, landing), stats, os.path.join(folder, "c1")))
    _run(sd.daily_counts(sd.line_stream(spark, landing), days, os.path.join(folder, "c2")))
    _land(spark, folder, "b", SECOND_DROP)
    _run(sd.movie_stats(sd.line_stream(spark, landing), stats, os.path.join(folder, "c1")))
    _run(sd.daily_counts(sd.line_stream(spark, landing), days, os.path.join(folder, "c2")))
    movie = {r["movieId"]: (r["n"], r["mean"]) for r in sd.current_movie_stats(spark, stats).collect()}
    assert movie == {10: (4, 3.0), 11: (1, 5.0)}
    day = {str(r["day"]): r["n"] for r in sd.current_daily_counts(spark, days).collect()}
    # 900000000 is 1998-07-09 UTC: a row far older than the rest still gets its own day.
    assert day == {"2001-09-09": 1, "2001-09-10": 2, "2001-09-11": 1, "1998-07-09": 1}


def test_streamed_upserts_keep_the_latest_line(spark, folder):
    landing = os.path.join(folder, "landing")
    listings = spark.createDataFrame(
        [(1, "Old (1990)", "Drama"), (2, "Kept (1991)", "Comedy")], "movieId BIGINT, title STRING, genres STRING"
    )
    _land(spark, folder, "a", [(10, "m.dat", 1, "1::New (1990)::Drama|War"), (11, "m.dat", 2, "x::y::z")])
    table, ckpt = os.path.join(folder, "catalog"), os.path.join(folder, "ckpt")
    _run(sd.upsert_movies(sd.line_stream(spark, landing), table, ckpt))
    _land(spark, folder, "b", [(12, "m.dat", 3, "1::Newer (1990)::War"), (13, "m.dat", 4, "3::Added (2001)::")])
    _run(sd.upsert_movies(sd.line_stream(spark, landing), table, ckpt))
    got = sorted(tuple(r) for r in sd.current_catalog(spark, table, listings).collect())
    assert got == [
        (1, "Newer (1990)", "War", "drop"),
        (2, "Kept (1991)", "Comedy", "catalog"),
        (3, "Added (2001)", "", "drop"),
    ]
    assert [r["line_id"] for r in sd.quarantined_movies(spark, table).collect()] == [11]


def test_many_small_files_are_taken_in_one_batch(spark, tmp_path):
    lines = [(i, "a.dat", i, f"{i}::1::4::86400") for i in range(1, 7)]
    spark.createDataFrame(lines, sd.LINE_SCHEMA).repartition(6).write.parquet(f"{tmp_path}/in")
    stream = sd.line_stream(spark, f"{tmp_path}/in", bytes_per_batch=1 << 20)
    sd.movie_stats(stream, f"{tmp_path}/stats", f"{tmp_path}/checkpoint").awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/stats/commits").count() == 1
    assert [tuple(r) for r in sd.current_movie_stats(spark, f"{tmp_path}/stats").collect()] == [(1, 6, 4.0)]
