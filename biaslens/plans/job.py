"""The ratings job: validated, joined ratings, both holdout splits and their models.

A :class:`RatingsJob` is bound to one pair of inputs (ratings and catalogue) and
writes each stage once, as the later stages and many reports read it:

``listings``     one listing per movie with release year and age
``rated``        valid ratings with title, genres and age (plus a stable row id)
``outer``        every rated row labelled ``development`` or ``validation``
``inner``        every development row labelled ``train``, ``test`` or ``dropped``

Split tables are partitioned by their label, so reading one set prunes the rest.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biaslens.operators import catalog as cat
from biaslens.operators import effects as fx
from biaslens.operators import split as sp
from biaslens.operators.joins import lookup_all
from biaslens.sources import tables
from biaslens.workspace import Workspace, input_version

OUTER_SEED = "1:outer"
OUTER_P = 0.1
INNER_SEED = "1:inner"
INNER_P = 0.2

# Intercept and penalty of the final model, chosen by the tuning sweeps.
FINAL_MU = 3.712482
FINAL_LAMBDA = 4.75

# Columns of the written tables that keep the leading digits of the splits' hashes.
OUTER_HASH = "outer_hash"
INNER_HASH = "inner_hash"

RATED_COLUMNS = ["userId", "movieId", "rating", "timestamp", "title", "genres"]

_JOBS: dict[tuple, RatingsJob] = {}
_JOBS_LOCK = threading.Lock()


class RatingsJob:
    """Stages of the ratings job over one ratings table and one catalogue."""

    def __init__(self, spark: SparkSession, ratings: DataFrame, catalog: DataFrame, tag: str,
                 ws: Workspace | None = None):
        self.spark = spark
        self.ratings_in = ratings
        self.catalog_in = catalog
        self.tag = tag
        self.ws = ws or Workspace.of(spark)
        self._models: dict[tuple, fx.Model] = {}
        self._lock = threading.RLock()

    @staticmethod
    def for_folder(spark: SparkSession, folder: str) -> RatingsJob:
        """The job over ``movie_ratings`` and ``movie_catalog`` in ``folder``, shared until their files change."""
        ws = Workspace.of(spark)
        tag = f"folder:{folder.rstrip('/')}:{input_version(spark, folder, 'movie_ratings', 'movie_catalog')}"
        key = (ws.root, tag)
        with _JOBS_LOCK:
            job = _JOBS.get(key)
            if job is None:
                job = RatingsJob(spark, tables.ratings(spark, folder), tables.catalog(spark, folder), tag, ws)
                _JOBS[key] = job
            return job

    # -- tables ---------------------------------------------------------------
    def _table(self, name: str, build, partition_by=None):
        return self.ws.table(name, (self.tag,), build, partition_by=partition_by)

    @cached_property
    def listings(self):
        """One listing per movie (smallest title, then genres) with year and Age; written."""
        return self._table("listings", lambda: cat.canonical_listings(self.catalog_in))

    @cached_property
    def rated(self):
        """Valid ratings joined to their movie's listing, with Age, the splits' hashes and a stable row id; written."""

        def build():
            valid = cat.valid_ratings(self.ratings_in)
            lst = self.listings
            listed = lst.df.select("movieId", "title", "genres", "Age")
            joined = lookup_all(valid, [(listed, "movieId", False, lst.rows)])
            hashes = [sp.hash_prefix(OUTER_SEED).alias(OUTER_HASH), sp.hash_prefix(INNER_SEED).alias(INNER_HASH)]
            return sp.with_row_id(joined.select(*RATED_COLUMNS, "Age", *hashes))

        return self._table("rated", build)

    @cached_property
    def outer_plan(self) -> sp.DrawPlan:
        return sp.plan_draw(self.rated.df, OUTER_P, OUTER_SEED, counts_store=self._counts_store("outer_counts"),
                            rows=self.rated.rows, prefix=F.col(OUTER_HASH))

    @cached_property
    def outer(self):
        """Rated rows labelled ``development`` or ``validation`` (cold drawn rows return); written."""
        flag = sp.drawn_flag(self.outer_plan, OUTER_SEED, prefix=F.col(OUTER_HASH))
        keys = self._keys_store("outer")
        return self._table("outer_split", lambda: sp.label_return_cold(self.rated.df, flag, keys).drop(OUTER_HASH),
                           partition_by=["set"])

    @property
    def development(self) -> DataFrame:
        return self.outer.df.where(F.col("set") == "development")

    @property
    def validation(self) -> DataFrame:
        return self.outer.df.where(F.col("set") == "validation")

    @cached_property
    def inner_plan(self) -> sp.DrawPlan:
        dev = self.development.drop("set", "returned")
        return sp.plan_draw(dev, INNER_P, INNER_SEED, counts_store=self._counts_store("inner_counts"), prefix=F.col(INNER_HASH))

    @cached_property
    def inner(self):
        """Development rows labelled ``train``, ``test`` or ``dropped``; written."""
        flag = sp.drawn_flag(self.inner_plan, INNER_SEED, prefix=F.col(INNER_HASH))
        dev = self.development.drop("set", "returned")
        keys = self._keys_store("inner")
        return self._table("inner_split", lambda: sp.label_drop_cold(dev, flag, keys).drop(INNER_HASH),
                           partition_by=["set"])

    @property
    def train(self) -> DataFrame:
        return self.inner.df.where(F.col("set") == "train")

    @property
    def test(self) -> DataFrame:
        return self.inner.df.where(F.col("set") == "test")

    @cached_property
    def mean_train(self) -> float:
        """Mean train rating; not a number for an empty train set, whose scores are null."""
        mean = self.train.agg(F.avg("rating")).first()[0]
        return float("nan") if mean is None else mean

    def _counts_store(self, name: str):
        def store(df: DataFrame) -> DataFrame:
            return self.ws.write(df, name, (self.tag,)).df

        return store

    def _keys_store(self, split: str):
        def store(df: DataFrame, name: str):
            w = self.ws.write(df, f"{split}_{name}", (self.tag,))
            return w.df, w.rows

        return store

    # -- models ---------------------------------------------------------------
    def model(self, name: str, effects: list[fx.Effect], mus: list[float], lams: list[float],
              on: str = "train") -> fx.Model:
        """Fit (once per run) a model on ``train`` or ``development``."""
        key = (name, on, tuple(effects), tuple(mus), tuple(lams))
        with self._lock:
            if key in self._models:
                return self._models[key]
        rows = self.train if on == "train" else self.development

        def store(df: DataFrame, part: str):
            w = self.ws.write(df, f"model_{name}_{part}", (self.tag,) + key)
            return w.df, w.rows

        model = fx.fit(rows, effects, mus, lams, store=store)
        with self._lock:
            self._models[key] = model
        return model

    def fitted(self, name: str, build):
        """The learned model ``name``, built once per job."""
        key = ("learned", name)
        with self._lock:
            if key not in self._models:
                self._models[key] = build()
            return self._models[key]

    def store(self, name: str, key: tuple = ()):
        """A function that writes a part of ``name`` and returns it with its row count."""

        def write(df: DataFrame, part: str) -> tuple[DataFrame, int]:
            written = self.ws.write(df, f"{name}_{part}", (self.tag, *key))
            return written.df, written.rows

        return write

    def final_model(self, mu: float = FINAL_MU, lam: float = FINAL_LAMBDA) -> fx.Model:
        """Movie, user, age and genre effects on the whole development set; genre is fitted, not added."""
        return self.model("final", [fx.MOVIE, fx.USER, fx.AGE, fx.GENRE_UNUSED], [mu], [lam], on="development")


# -- the same stages in SQL, for checking the job against an independent engine --

# One listing per movie, and valid ratings joined to it.
RATED_SQL = """
listing AS (
  SELECT movieId, title, genres FROM (
    SELECT movieId, title, genres,
           row_number() OVER (PARTITION BY movieId
                              ORDER BY title ASC NULLS LAST, genres ASC NULLS LAST) AS rn
    FROM movie_catalog) WHERE rn = 1
),
rated AS (
  SELECT r.userId, r.movieId, r.rating, r."timestamp", l.title, l.genres,
         CASE WHEN length(l.title) >= 5
                   AND regexp_full_match(substr(l.title, length(l.title) - 4, 4), '[0-9]{4}')
              THEN 2020 - CAST(substr(l.title, length(l.title) - 4, 4) AS INTEGER) END AS Age
  FROM movie_ratings r LEFT JOIN listing l ON r.movieId = l.movieId
  WHERE r.rating >= 0.5 AND r.rating <= 5 AND floor(r.rating * 2) = r.rating * 2
    AND r."timestamp" IS NOT NULL
)"""


def draw_sql(name: str, source: str, seed: str, p: float) -> str:
    """CTEs that add ``stratum`` and ``drawn`` to ``source`` as ``name``: a plain window per stratum."""
    return f"""
{name}_q AS (SELECT quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]) AS qs FROM {source}),
{name}_c AS (SELECT DISTINCT unnest(qs) AS c FROM {name}_q),
{name}_cuts AS (SELECT c FROM {name}_c
                WHERE c > (SELECT min(c) FROM {name}_c) AND c < (SELECT max(c) FROM {name}_c)),
{name}_s AS (
  SELECT x.*, (SELECT count(*) FROM {name}_cuts WHERE c < x.rating) AS stratum,
         md5('{seed}:' || x.userId || ':' || x.movieId || ':' || x."timestamp") AS h
  FROM {source} x),
{name} AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h, userId, movieId, "timestamp", rating)
            <= ceil(count(*) OVER (PARTITION BY stratum) * CAST({p!r} AS DOUBLE)) AS drawn
  FROM {name}_s)"""


# Both splits: ``outer_split`` labels rated rows, ``inner_split`` labels development rows.
SPLITS_SQL = (
    "WITH "
    + RATED_SQL
    + ","
    + draw_sql("outer_d", "rated", OUTER_SEED, OUTER_P)
    + """,
outer_keep_m AS (SELECT DISTINCT movieId FROM outer_d WHERE NOT drawn),
outer_keep_u AS (SELECT DISTINCT userId FROM outer_d WHERE NOT drawn),
outer_split AS (
  SELECT userId, movieId, rating, "timestamp", title, genres, Age,
         CASE WHEN drawn AND movieId IN (SELECT movieId FROM outer_keep_m)
                   AND userId IN (SELECT userId FROM outer_keep_u)
              THEN 'validation' ELSE 'development' END AS "set",
         drawn AND NOT (movieId IN (SELECT movieId FROM outer_keep_m)
                        AND userId IN (SELECT userId FROM outer_keep_u)) AS returned
  FROM outer_d),
development AS (SELECT userId, movieId, rating, "timestamp", title, genres, Age
                FROM outer_split WHERE "set" = 'development'),
validation AS (SELECT userId, movieId, rating, "timestamp", title, genres, Age
               FROM outer_split WHERE "set" = 'validation'),"""
    + draw_sql("inner_d", "development", INNER_SEED, INNER_P)
    + """,
inner_keep_m AS (SELECT DISTINCT movieId FROM inner_d WHERE NOT drawn),
inner_keep_u AS (SELECT DISTINCT userId FROM inner_d WHERE NOT drawn),
inner_split AS (
  SELECT userId, movieId, rating, "timestamp", title, genres, Age,
         CASE WHEN NOT drawn THEN 'train'
              WHEN movieId IN (SELECT movieId FROM inner_keep_m)
                   AND userId IN (SELECT userId FROM inner_keep_u) THEN 'test'
              ELSE 'dropped' END AS "set"
  FROM inner_d),
train AS (SELECT * FROM inner_split WHERE "set" = 'train'),
test AS (SELECT * FROM inner_split WHERE "set" = 'test')
"""
)
