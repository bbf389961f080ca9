"""Parsers for ``::``-delimited rating and movie lines.

Dropped files arrive as raw text lines (``userId::movieId::rating::timestamp``
and ``movieId::title::genres``).  The parsers validate each line with column
expressions, so parsing runs in the JVM and scales with the number of lines;
every input line yields exactly one output row, valid or flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biaslens.functions.columns import clean_line, is_valid_stars, positive_long, strip_outer_blanks

FIELD_SEP = "::"

# Epoch seconds stay below this; larger values are times in milliseconds.
MAX_EPOCH_SECONDS = 10**10


def _reason(*checks: tuple[Column, str]) -> Column:
    """The label of the first failing check, or null when all pass."""
    expr = None
    for ok, label in reversed(checks):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(label)).otherwise(expr if expr is not None else F.lit(None))
    return expr.cast("string")


# Parsing runs as a few narrow projection steps (clean text, split fields, typed
# values, reason) rather than one expression: each step's columns are computed
# once per row and every step stays small enough for whole-stage code generation.


def _parsed(lines: DataFrame, keep: list[str], steps: list[dict[str, Column]], out: list[Column]) -> DataFrame:
    cols = [F.col("line_id")] + [F.col(c) for c in keep]
    df = lines.select(*cols, F.col("line"))
    for step in steps:
        df = df.withColumns(step)
    return df.select(*cols, *out)


def parse_rating_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per input line: ``line_id``, typed rating fields, ``valid`` and ``reason``.

    ``keep`` names extra input columns (such as ``source`` and ``line_no``) to carry along.
    """
    c = F.col
    steps = [
        {"_t": clean_line(c("line"))},
        {"_p": F.split(c("_t"), "::", -1)},
        {"_n": F.size(c("_p")), **{f"_f{i}": F.get(c("_p"), i) for i in range(4)}},
        {
            "_u": positive_long(c("_f0")),
            "_m": positive_long(c("_f1")),
            "_r": F.when(c("_f2").rlike(r"^[0-9]*\.?[0-9]*\z") & c("_f2").rlike("[0-9]"), c("_f2").try_cast("double")),
            "_ts": F.when(c("_f3").rlike(r"^[0-9]+\z"), c("_f3").try_cast("bigint")),
        },
        {
            "reason": _reason(
                (c("_t") != F.lit(""), "empty"),
                (c("_n") == 4, "field_count"),
                (c("_u").isNotNull(), "bad_user"),
                (c("_m").isNotNull(), "bad_movie"),
                (c("_r").isNotNull(), "bad_rating"),
                (is_valid_stars(c("_r")), "rating_out_of_range"),
                (c("_ts").isNotNull(), "bad_timestamp"),
                (c("_ts").isNotNull() & (c("_ts") < F.lit(MAX_EPOCH_SECONDS)), "timestamp_not_seconds"),
            )
        },
        {"valid": c("reason").isNull()},
    ]
    ok = c("valid")
    out = [
        F.when(ok, c("_u")).alias("userId"),
        F.when(ok, c("_m")).alias("movieId"),
        F.when(ok, c("_r")).alias("rating"),
        F.when(ok, c("_ts")).alias("timestamp"),
        ok.alias("valid"),
        c("reason"),
    ]
    return _parsed(lines, keep or [], steps, out)


def parse_movie_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per input line: ``line_id``, ``movieId``, ``title``, ``genres``, ``valid``, ``reason``.

    The line splits into at most three fields, so a title holding ``::`` leaves
    the rest in ``genres``; each field is then trimmed of outer blanks.
    """
    c = F.col
    steps = [
        {"_t": clean_line(c("line"))},
        {"_p": F.split(c("_t"), "::", 3)},
        {
            "_n": F.size(c("_p")),
            "_mt": strip_outer_blanks(F.get(c("_p"), 0)),
            "_title": strip_outer_blanks(F.get(c("_p"), 1)),
            "_genres": strip_outer_blanks(F.get(c("_p"), 2)),
        },
        {"_m": positive_long(c("_mt"))},
        {
            "reason": _reason(
                (c("_t") != F.lit(""), "empty"),
                (c("_n") >= 3, "field_count"),
                (c("_m").isNotNull(), "bad_movie"),
            )
        },
        {"valid": c("reason").isNull()},
    ]
    ok = c("valid")
    out = [
        F.when(ok, c("_m")).alias("movieId"),
        F.when(ok, c("_title")).alias("title"),
        F.when(ok, c("_genres")).alias("genres"),
        ok.alias("valid"),
        c("reason"),
    ]
    return _parsed(lines, keep or [], steps, out)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line (``value``), in parallel across file splits.

    Only ``\n`` ends a line, so a stray carriage return stays inside its line
    (where the parsers strip a trailing one) instead of splitting it.
    """
    return spark.read.option("lineSep", "\n").text(path)


RATINGS_DAT_SCHEMA = "userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT"


def read_ratings_dat(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless ``userId::movieId::rating::timestamp`` files into four typed columns.

    Malformed lines give nulls rather than errors; use :func:`parse_rating_lines`
    to flag them instead.
    """
    parts = (
        read_text_lines(spark, path)
        .select(clean_line(F.col("value")).alias("t"))
        .select(F.split(F.col("t"), "::", -1).alias("p"))
    )
    return parts.select(
        F.get(F.col("p"), 0).try_cast("bigint").alias("userId"),
        F.get(F.col("p"), 1).try_cast("bigint").alias("movieId"),
        F.get(F.col("p"), 2).try_cast("double").alias("rating"),
        F.get(F.col("p"), 3).try_cast("bigint").alias("timestamp"),
    )


def read_movies_dat(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless ``movieId::title::genres`` files into a typed table.

    There is no quote handling: a line splits into at most three fields, the
    third keeping any remainder, and missing fields are empty strings.  A
    leading byte-order mark and trailing carriage returns are removed.
    """
    text = F.regexp_replace(F.regexp_replace(F.col("value"), "^\ufeff", ""), "\r+$", "")
    parts = (
        read_text_lines(spark, path)
        .select(text.alias("t"))
        .select(F.split(F.col("t"), "::", 3).alias("p"))
    )
    return parts.select(
        F.get(F.col("p"), 0).try_cast("bigint").alias("movieId"),
        F.coalesce(F.get(F.col("p"), 1), F.lit("")).alias("title"),
        F.coalesce(F.get(F.col("p"), 2), F.lit("")).alias("genres"),
    )


PARSED_RATING_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("reason", T.StringType()),
    ]
)
