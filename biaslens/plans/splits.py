"""Reports on the joined ratings and the two holdout splits.

Each function takes a Spark session and the folder holding ``movie_ratings``
and ``movie_catalog`` and returns a DataFrame; the written stage tables are
shared by all reports of the same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biaslens.operators.split import stratum_of
from biaslens.plans.job import RATED_COLUMNS, SPLITS_SQL, RatingsJob

SPLIT_SUMMARY_SCHEMA = (
    "n_input BIGINT, n_drawn_outer BIGINT, n_returned BIGINT, n_development BIGINT, n_validation BIGINT, "
    "n_drawn_inner BIGINT, n_dropped BIGINT, n_train BIGINT, n_test BIGINT, n_users BIGINT, n_movies BIGINT, "
    "mean_train DOUBLE"
)


def rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid rating with its movie's title and genres (null for unlisted movies)."""
    return RatingsJob.for_folder(spark, folder).rated.df.select(*RATED_COLUMNS)


def holdout_return_cold(spark: SparkSession, folder: str) -> DataFrame:
    """Each rated row with its set, ``development`` or ``validation``; ``returned`` marks cold drawn rows."""
    job = RatingsJob.for_folder(spark, folder)
    return job.outer.df.select(*RATED_COLUMNS, "set", "returned")


def holdout_drop_cold(spark: SparkSession, folder: str) -> DataFrame:
    """Each development row with its set, ``train``, ``test`` or ``dropped``."""
    job = RatingsJob.for_folder(spark, folder)
    return job.inner.df.select(*RATED_COLUMNS, "set")


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row of sizes for both splits, distinct train users and movies, and the train mean."""
    job = RatingsJob.for_folder(spark, folder)
    outer = job.outer.df.agg(
        F.count(F.lit(1)).alias("n_input"),
        F.count_if((F.col("set") == "validation") | F.col("returned")).alias("n_drawn_outer"),
        F.count_if(F.col("returned")).alias("n_returned"),
        F.count_if(F.col("set") == "development").alias("n_development"),
        F.count_if(F.col("set") == "validation").alias("n_validation"),
    )
    inner = job.inner.df.agg(
        F.count_if(F.col("set") != "train").alias("n_drawn_inner"),
        F.count_if(F.col("set") == "dropped").alias("n_dropped"),
        F.count_if(F.col("set") == "train").alias("n_train"),
        F.count_if(F.col("set") == "test").alias("n_test"),
    )
    train = job.train.agg(
        F.count_distinct("userId").alias("n_users"),
        F.count_distinct("movieId").alias("n_movies"),
        F.avg("rating").alias("mean_train"),
    )
    row = {**outer.first().asDict(), **inner.first().asDict(), **train.first().asDict()}
    return spark.createDataFrame([row], SPLIT_SUMMARY_SCHEMA)


def stratum_cut_points(spark: SparkSession, folder: str) -> DataFrame:
    """Rating cut points and stratum sizes used by the validation holdout."""
    job = RatingsJob.for_folder(spark, folder)
    cuts = job.outer_plan.cuts
    stratum = stratum_of(F.col("rating"), cuts)
    lower = F.lit(None).cast("double")
    for i, c in enumerate(cuts):
        lower = F.when(F.col("stratum") == i + 1, F.lit(c)).otherwise(lower)
    return (
        job.rated.df.groupBy(stratum.alias("stratum"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))
        .select(F.col("stratum").cast("int").alias("stratum"), "n", lower.alias("lower"), "min_rating", "max_rating")
    )


# -- the same reports in SQL, for checking against an independent engine ---------

SPLIT_SUMMARY_SQL = SPLITS_SQL + """
SELECT (SELECT count(*) FROM outer_split) AS n_input,
       (SELECT count(*) FROM outer_split WHERE "set" = 'validation' OR returned) AS n_drawn_outer,
       (SELECT count(*) FROM outer_split WHERE returned) AS n_returned,
       (SELECT count(*) FROM development) AS n_development,
       (SELECT count(*) FROM validation) AS n_validation,
       (SELECT count(*) FROM inner_split WHERE "set" <> 'train') AS n_drawn_inner,
       (SELECT count(*) FROM inner_split WHERE "set" = 'dropped') AS n_dropped,
       (SELECT count(*) FROM train) AS n_train,
       (SELECT count(*) FROM test) AS n_test,
       (SELECT count(DISTINCT userId) FROM train) AS n_users,
       (SELECT count(DISTINCT movieId) FROM train) AS n_movies,
       (SELECT avg(rating) FROM train) AS mean_train"""

STRATUM_CUT_POINTS_SQL = SPLITS_SQL + """
SELECT CAST(stratum AS INTEGER) AS stratum, count(*) AS n,
       (SELECT max(c) FROM outer_d_cuts WHERE c < min(o.rating)) AS lower,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM outer_d o GROUP BY stratum"""
