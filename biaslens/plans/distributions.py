"""Distributions behind the analysis charts, returned as tables.

Histograms use equal-width bins centred on multiples of the width ``w``:
``w = (max - min) / (bins - 1)`` and a value ``x`` falls in bin
``ceil(x / w - 0.5)`` (closed on the right).  Every bin from the lowest to the
highest occupied one is returned, empty bins with count 0.

The rating density is a Gaussian kernel density at 512 even points with the
rule-of-thumb bandwidth ``0.9 * min(sd, IQR / 1.34) * n ** (-1/5)``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biaslens.plans.job import SPLITS_SQL, RatingsJob

HISTOGRAM_SCHEMA = "bin BIGINT, center DOUBLE, count BIGINT"
DENSITY_SCHEMA = "idx INT, x DOUBLE, density DOUBLE"
DENSITY_POINTS = 512
# Minimum number of users for the per-user histogram, counted over users as the analysis does.
MIN_USERS = 100
# Minimum train ratings per user for the histogram of active users.
MIN_USER_RATINGS = 100


def equal_width_histogram(values: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram of ``column``: one row per bin from the lowest to the highest occupied."""
    spark = values.sparkSession
    x = F.col(column)
    stats = values.where(x.isNotNull()).agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.count(x).alias("n")).first()
    if stats is None or stats["n"] == 0:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    lo, hi = stats["lo"], stats["hi"]
    if lo == hi:
        return values.where(x.isNotNull()).agg(
            F.lit(0).cast("bigint").alias("bin"), F.lit(float(lo)).alias("center"), F.count(F.lit(1)).alias("count")
        )
    w = (hi - lo) / (bins - 1)
    binned = values.where(x.isNotNull()).groupBy(F.ceil(x / F.lit(w) - F.lit(0.5)).cast("bigint").alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    edges = binned.agg(F.min("bin").alias("a"), F.max("bin").alias("b")).first()
    # At most ``bins + 1`` bins lie between the extremes.
    all_bins = spark.range(edges["a"], edges["b"] + 1).select(F.col("id").alias("bin"))
    return all_bins.join(F.broadcast(binned), "bin", "left").select(
        "bin", (F.col("bin") * F.lit(w)).alias("center"), F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def _user_means(job: RatingsJob):
    """Mean ``m`` and number ``n`` of each user's train ratings; written, as a histogram reads them several times."""
    return job.ws.table("train_user_means", (job.tag,),
                        lambda: job.train.groupBy("userId").agg(F.avg("rating").alias("m"), F.count("*").alias("n")))


def user_mean_histogram(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    """Histogram of per-user mean train ratings; empty when there are fewer than 100 users.

    The threshold counts users, not ratings per user, as in the original analysis.
    """
    means = _user_means(RatingsJob.for_folder(spark, folder))
    if means.rows < MIN_USERS:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    return equal_width_histogram(means.df, "m", bins)


def active_user_mean_histogram(spark: SparkSession, folder: str, bins: int = 30,
                               min_ratings: int = MIN_USER_RATINGS) -> DataFrame:
    """Histogram of mean train ratings of users with at least ``min_ratings`` train ratings."""
    means = _user_means(RatingsJob.for_folder(spark, folder)).df
    return equal_width_histogram(means.where(F.col("n") >= min_ratings), "m", bins)


def movie_effect_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Histogram of unpenalised movie effects (mean of rating minus the train mean per movie)."""
    job = RatingsJob.for_folder(spark, folder)
    mu = job.mean_train
    effects = job.ws.table("train_movie_means", (job.tag,),
                           lambda: job.train.groupBy("movieId").agg(F.avg(F.col("rating") - F.lit(mu)).alias("b")))
    return equal_width_histogram(effects.df, "b", bins)


def kernel_density(values: DataFrame, column: str, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density of ``column`` at ``points`` even points from min to max.

    Values are counted per distinct value first, so the work grows with the
    number of distinct values, not rows.  Each distinct value adds its kernel term
    to every grid point; no value list passes through the driver.
    """
    spark = values.sparkSession
    x = F.col(column)
    v = values.where(x.isNotNull())
    stats = v.agg(F.count(x).alias("n"), F.stddev_samp(x).alias("sd"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    n, sd, lo, hi = stats["n"], stats["sd"], stats["lo"], stats["hi"]
    if n == 0 or lo == hi:
        return spark.createDataFrame([], DENSITY_SCHEMA)
    counts = v.groupBy(x.cast("double").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    q = counts.agg(F.percentile("v", F.array(F.lit(0.25), F.lit(0.75)), F.col("c")).alias("q")).first()["q"]
    iqr = q[1] - q[0]
    spread = sd if iqr == 0 else min(sd, iqr / 1.34)
    h = 0.9 * spread * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    at = F.lit(float(lo)) + F.col("idx") * F.lit(step)
    terms = (
        counts.select("v", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("idx"))
        .select("idx", (F.col("c") * F.exp(-F.pow((at - F.col("v")) / F.lit(h), 2) / 2)).alias("t"))
    )
    norm = n * h * math.sqrt(2 * math.pi)
    sums = terms.groupBy("idx").agg((F.sum("t") / F.lit(norm)).alias("density"))
    grid = spark.range(points).select(F.col("id").cast("int").alias("idx"))
    # ``sums`` has at most ``points`` rows.
    return grid.join(F.broadcast(sums), "idx", "left").select(
        "idx", at.alias("x"), F.coalesce("density", F.lit(0.0)).alias("density")
    )


def rating_density(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density curve of development ratings at 512 points."""
    return kernel_density(RatingsJob.for_folder(spark, folder).development, "rating")


# -- the same distributions in SQL, for checking against an independent engine ----


def _histogram_sql(values_cte: str, bins: int, gate: str = "") -> str:
    return SPLITS_SQL + f""",
vals AS ({values_cte}),
st AS (SELECT min(x) AS lo, max(x) AS hi, count(x) AS n FROM vals),
wd AS (SELECT (hi - lo) / {bins - 1} AS w FROM st WHERE hi > lo {gate}),
b AS (SELECT CAST(ceil(x / w - 0.5) AS BIGINT) AS bin, count(*) AS c FROM vals, wd WHERE x IS NOT NULL GROUP BY 1),
r AS (SELECT unnest(range((SELECT min(bin) FROM b), (SELECT max(bin) FROM b) + 1)) AS bin)
SELECT r.bin, r.bin * (SELECT w FROM wd) AS center, coalesce(b.c, 0) AS count FROM r LEFT JOIN b USING (bin)
UNION ALL
SELECT 0, lo, n FROM st WHERE hi = lo {gate}"""


USER_MEAN_HISTOGRAM_SQL = _histogram_sql(
    "SELECT avg(rating) AS x FROM train GROUP BY userId", 30,
    "AND (SELECT count(DISTINCT userId) FROM train) >= 100",
)
ACTIVE_USER_MEAN_HISTOGRAM_SQL = _histogram_sql(
    "SELECT avg(rating) AS x FROM train GROUP BY userId HAVING count(*) >= 100", 30
)
MOVIE_EFFECT_HISTOGRAM_SQL = _histogram_sql(
    "SELECT avg(rating - (SELECT avg(rating) FROM train)) AS x FROM train GROUP BY movieId", 10
)
RATING_DENSITY_SQL = SPLITS_SQL + """,
st AS (SELECT count(*) AS n, stddev_samp(rating) AS sd, min(rating) AS lo, max(rating) AS hi,
              quantile_cont(rating, 0.75) - quantile_cont(rating, 0.25) AS iqr FROM development),
bw AS (SELECT *, 0.9 * (CASE WHEN iqr = 0 THEN sd ELSE least(sd, iqr / 1.34) END) * pow(n, -0.2) AS h
       FROM st WHERE hi > lo),
g AS (SELECT CAST(i AS INTEGER) AS idx, lo + i * ((hi - lo) / 511) AS x FROM bw, range(512) t(i)),
c AS (SELECT rating AS v, count(*) AS k FROM development GROUP BY rating)
SELECT idx, x, sum(k * exp(-pow((x - v) / h, 2) / 2)) / (any_value(n) * any_value(h) * sqrt(2 * pi())) AS density
FROM g, c, bw GROUP BY idx, x"""
