"""Streaming jobs over dropped rating and movie lines.

Dropped files of raw lines (``line_id, source, line_no, line``) land in a
folder; each job reads that folder as a Structured Streaming file source and
keeps a table up to date.  Every job takes the folder to read, the folder of
the table it writes and a checkpoint folder; progress and state live in the
checkpoint, so a stopped job restarts where it left off and a replayed batch
is written once (see :mod:`biaslens.streaming.batches`).

No job sets a watermark: a rating that arrives long after its time still
counts, and no day or movie is ever closed.  The state this keeps is one row
per movie or per day, which stays small however many ratings flow through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from biaslens.operators import catalog as cat
from biaslens.operators import effects as fx
from biaslens.operators.joins import lookup
from biaslens.sources import lines as ln
from biaslens.streaming.batches import BatchLog, latest_per_key

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

RATING_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)

MOVIE_STATS_SCHEMA = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("total", T.DoubleType()),
    ]
)

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("n", T.LongType()),
        T.StructField("total", T.DoubleType()),
    ]
)

MOVIE_DROP_SCHEMA = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("line_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

SECONDS_PER_DAY = 86400


def line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None, fmt: str = "parquet",
                bytes_per_batch: int | None = None) -> DataFrame:
    """Dropped line files under ``folder`` (subfolders included) as a stream.

    ``files_per_batch`` or ``bytes_per_batch`` bounds how many new files one micro-batch takes, so a
    backlog is worked off in batches of a known size.  Each batch has a fixed cost, so many
    small files are better bounded by their bytes.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", int(bytes_per_batch))
    return reader.format(fmt).load(folder)


def _start(writer, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _valid_ratings(lines: DataFrame) -> DataFrame:
    return ln.parse_rating_lines(lines).where(F.col("valid")).select(*[f.name for f in RATING_SCHEMA.fields])


def _logs(table: str) -> tuple[BatchLog, BatchLog]:
    base = table.rstrip("/")
    return BatchLog(f"{base}/valid", RATING_SCHEMA), BatchLog(f"{base}/quarantine", QUARANTINE_SCHEMA)


def ingest_ratings(lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse each batch of rating lines; append valid ratings and quarantine the rest, exactly once."""
    valid_log, quarantine_log = _logs(table)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = ln.parse_rating_lines(batch, keep=["source", "line_no"]).persist()
        valid_log.append(parsed.where(F.col("valid")), batch_id)
        quarantine_log.append(parsed.where(~F.col("valid")), batch_id)
        parsed.unpersist()

    return _start(lines.writeStream.foreachBatch(write), checkpoint, trigger, "ingest_ratings")


def ingested_ratings(spark: SparkSession, table: str) -> DataFrame:
    """The ratings table written by :func:`ingest_ratings`."""
    return _logs(table)[0].read(spark)


def quarantined_ratings(spark: SparkSession, table: str) -> DataFrame:
    """The invalid rating lines set aside by :func:`ingest_ratings`, with the reason."""
    return _logs(table)[1].read(spark)


def _update_log(df: DataFrame, log: BatchLog, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    writer = df.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: log.append(batch, batch_id))
    return _start(writer, checkpoint, trigger, name)


def movie_stats(lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running count and rating sum per movie; each batch writes the movies it changed."""
    agg = _valid_ratings(lines).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )
    return _update_log(agg, BatchLog(table, MOVIE_STATS_SCHEMA), checkpoint, trigger, "movie_stats")


def current_movie_stats(spark: SparkSession, table: str) -> DataFrame:
    """Per movie: ``n`` valid dropped ratings and their ``mean``."""
    latest = latest_per_key(BatchLog(table, MOVIE_STATS_SCHEMA), spark, ["movieId"])
    return latest.select("movieId", "n", (F.col("total") / F.col("n")).alias("mean"))


def utc_day(seconds: str) -> F.Column:
    """The UTC calendar date of epoch seconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(seconds) / SECONDS_PER_DAY).cast("int"))


def daily_counts(lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running count and rating sum per UTC day of rating time; late rows update their own day."""
    agg = (
        _valid_ratings(lines)
        .select(utc_day("timestamp").alias("day"), "rating")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    )
    return _update_log(agg, BatchLog(table, DAILY_SCHEMA), checkpoint, trigger, "daily_counts")


def current_daily_counts(spark: SparkSession, table: str) -> DataFrame:
    """Per UTC day: ``n`` valid dropped ratings and their ``mean``."""
    latest = latest_per_key(BatchLog(table, DAILY_SCHEMA), spark, ["day"])
    return latest.select("day", "n", (F.col("total") / F.col("n")).alias("mean"))


def _movie_logs(table: str) -> tuple[BatchLog, BatchLog]:
    base = table.rstrip("/")
    return BatchLog(f"{base}/upserts", MOVIE_DROP_SCHEMA), BatchLog(f"{base}/quarantine", QUARANTINE_SCHEMA)


def upsert_movies(lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge each batch of movie lines into the catalogue's upsert log; quarantine unreadable lines.

    A batch is first reduced to its latest valid line per movie, so the log
    grows with the number of changed movies, not with the number of lines.
    """
    upsert_log, quarantine_log = _movie_logs(table)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = ln.parse_movie_lines(batch, keep=["source", "line_no"]).persist()
        latest = (
            parsed.where(F.col("valid"))
            .groupBy("movieId")
            .agg(F.max_by(F.struct("line_id", "title", "genres"), F.col("line_id")).alias("d"))
            .select("movieId", "d.line_id", "d.title", "d.genres")
        )
        upsert_log.append(latest, batch_id)
        quarantine_log.append(parsed.where(~F.col("valid")), batch_id)
        parsed.unpersist()

    return _start(lines.writeStream.foreachBatch(write), checkpoint, trigger, "upsert_movies")


def current_catalog(spark: SparkSession, table: str, listings: DataFrame) -> DataFrame:
    """The catalogue with every applied upsert: the latest dropped line per movie wins, else the listing."""
    drops = _movie_logs(table)[0].read(spark).withColumn("valid", F.lit(True))
    return cat.upsert_catalog(listings, drops)


def quarantined_movies(spark: SparkSession, table: str) -> DataFrame:
    """The unreadable movie lines set aside by :func:`upsert_movies`."""
    return _movie_logs(table)[1].read(spark)


def score_ratings(
    lines: DataFrame,
    model: fx.Model,
    ages: DataFrame,
    table: str,
    checkpoint: str,
    ages_rows: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Score valid dropped ratings with a fixed fitted model and append them to a Parquet table.

    The model's effect tables and the movie ages are static lookups joined to
    each batch; the file sink's own log makes the appends exactly once.
    """
    valid = _valid_ratings(lines).select("line_id", "userId", "movieId", "rating")
    rows = lookup(valid, ages.select("movieId", "Age"), ["movieId"], "left", rows=ages_rows)
    scored = fx.with_predictions(model, rows).select(
        "line_id", "userId", "movieId", "rating", F.col("pred0").alias("pred")
    )
    writer = scored.writeStream.format("parquet").option("path", table).outputMode("append")
    return _start(writer, checkpoint, trigger, "score_ratings")


SCORED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("pred", T.DoubleType()),
    ]
)


def scored_ratings(spark: SparkSession, table: str) -> DataFrame:
    """The table written by :func:`score_ratings` (only committed files, through the sink's log)."""
    return spark.read.schema(SCORED_SCHEMA).parquet(table)
