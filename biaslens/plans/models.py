"""Model scores, tuning sweeps, the final validation and the leaderboard.

All models are configurations of :func:`biaslens.operators.effects.fit`.  The
inner split (``train`` / ``test``) is used for model selection; the final model
is refitted on the whole development set with a fixed intercept and penalty
and scored once on the validation set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biaslens.functions.columns import epoch_to_utc_date, format_fixed, split_genres
from biaslens.operators import effects as fx
from biaslens.operators.joins import lookup
from biaslens.operators.recommend import global_rank
from biaslens.plans.job import FINAL_LAMBDA, FINAL_MU, RatingsJob

DEFAULT_LAMBDA = 4.75

# Penalty grid: 0 to 10 in steps of 0.25 (41 values).
LAMBDA_GRID = [0.25 * i for i in range(41)]
# Separate movie and user penalties: each 0 to 10 in steps of 1 (121 pairs).
PENALTY_STEPS = [float(i) for i in range(11)]
# Intercept offsets from the train mean for the age model: -0.2 to 0.7 in steps of 0.05 (19 values).
AGE_OFFSETS = [-0.2 + 0.05 * k for k in range(19)]
# Intercept offsets from the train mean for the genre model: 0.1 to 0.3 in steps of 0.05 (5 values).
GENRE_OFFSETS = [0.1 + 0.05 * k for k in range(5)]

MODEL_SCORE_SCHEMA = "rmse DOUBLE, mu DOUBLE, n_test BIGINT, n_unscored BIGINT"


def _score_row(spark: SparkSession, job: RatingsJob, name: str, effects: list[fx.Effect], lam: float,
               mu: float | None = None) -> DataFrame:
    mu = job.mean_train if mu is None else mu
    model = job.model(name, effects, [mu], [lam])
    s = fx.score(model, job.test)
    return s.select(F.col("rmse0").alias("rmse"), F.lit(mu).cast("double").alias("mu"), "n_test", "n_unscored")


def model_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline: predict the mean train rating for every test rating."""
    return _score_row(spark, RatingsJob.for_folder(spark, folder), "mean", [], 0.0)


def model_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Mean plus an unpenalised movie effect."""
    return _score_row(spark, RatingsJob.for_folder(spark, folder), "movie", [fx.MOVIE], 0.0)


def model_movie_user(spark: SparkSession, folder: str) -> DataFrame:
    """Mean plus unpenalised movie and user effects."""
    return _score_row(spark, RatingsJob.for_folder(spark, folder), "movie_user", [fx.MOVIE, fx.USER], 0.0)


def model_regularized(spark: SparkSession, folder: str, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Mean plus movie and user effects shrunk by one shared penalty ``lam``."""
    if lam < 0:
        raise ValueError("lam must be >= 0")
    return _score_row(spark, RatingsJob.for_folder(spark, folder), "regularized", [fx.MOVIE, fx.USER], lam)


def model_age(spark: SparkSession, folder: str) -> DataFrame:
    """Regularised movie and user effects plus an age effect in the mean-based form."""
    job = RatingsJob.for_folder(spark, folder)
    return _score_row(spark, job, "age", [fx.MOVIE, fx.USER, fx.AGE_MEAN], DEFAULT_LAMBDA)


def model_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Movie, user, age and genre-list effects fitted; the genre effect is not added to predictions."""
    job = RatingsJob.for_folder(spark, folder)
    return _score_row(spark, job, "genre", [fx.MOVIE, fx.USER, fx.AGE, fx.GENRE_UNUSED], DEFAULT_LAMBDA)


def model_genre_with_genre_effect(spark: SparkSession, folder: str) -> DataFrame:
    """The four-effect model with the genre-list effect added to predictions."""
    job = RatingsJob.for_folder(spark, folder)
    return _score_row(spark, job, "genre_added", [fx.MOVIE, fx.USER, fx.AGE, fx.GENRE], DEFAULT_LAMBDA)


def _sweep(job: RatingsJob, name: str, effects: list[fx.Effect], mus: list[float], lams: list[float]) -> DataFrame:
    """One row per grid point with its RMSE, and ``best`` on the lowest non-null RMSE (first on ties)."""
    model = job.model(name, effects, mus, lams)
    s = fx.score(model, job.test)
    G = len(mus)
    points = F.array(
        *[
            F.struct(F.lit(g).alias("grid_index"), F.lit(float(mus[g])).alias("mu"),
                     F.lit(float(lams[g])).alias("lam"), F.col(f"rmse{g}").alias("rmse"))
            for g in range(G)
        ]
    )
    return _with_best(s.select(F.inline(points)))


def _with_best(rows: DataFrame) -> DataFrame:
    """Mark ``best`` on the lowest non-null RMSE (first grid point on ties); one row per grid point."""
    w = Window.orderBy(F.col("rmse").isNull(), "rmse", "grid_index")
    return rows.withColumn("best", (F.row_number().over(w) == 1) & F.col("rmse").isNotNull())


def sweep_lambda(spark: SparkSession, folder: str) -> DataFrame:
    """Regularised movie and user model scored for 41 penalties from 0 to 10."""
    job = RatingsJob.for_folder(spark, folder)
    mu = job.mean_train
    out = _sweep(job, "sweep_lambda", [fx.MOVIE, fx.USER], [mu] * len(LAMBDA_GRID), LAMBDA_GRID)
    return out.select(F.col("grid_index").cast("int"), "lam", "rmse", "best")


def sweep_penalty_pairs(spark: SparkSession, folder: str, steps: list[float] | None = None) -> DataFrame:
    """Regularised movie and user model scored for every pair of separate movie and user penalties.

    The final model shares one penalty between its effects.  This sweep fits
    all ``len(steps) ** 2`` pairs in one pass (one value column per pair) and
    scores them on the test split, showing what the shared penalty costs.
    """
    steps = PENALTY_STEPS if steps is None else [float(x) for x in steps]
    job = RatingsJob.for_folder(spark, folder)
    pairs = [(a, b) for a in steps for b in steps]
    model = job.model("sweep_penalty_pairs", [fx.MOVIE, fx.USER], [job.mean_train] * len(pairs), pairs)
    s = fx.score(model, job.test)
    points = F.array(
        *[
            F.struct(F.lit(g).alias("grid_index"), F.lit(a).alias("lam_movie"), F.lit(b).alias("lam_user"),
                     F.col(f"rmse{g}").alias("rmse"))
            for g, (a, b) in enumerate(pairs)
        ]
    )
    return _with_best(s.select(F.inline(points))).select(
        F.col("grid_index").cast("int"), "lam_movie", "lam_user", "rmse", "best"
    )


def _intercept_sweep(job: RatingsJob, name: str, effects: list[fx.Effect], offsets: list[float]) -> DataFrame:
    mean = job.mean_train
    mus = [mean + o for o in offsets]
    out = _sweep(job, name, effects, mus, [DEFAULT_LAMBDA] * len(mus))
    offset = F.array(*[F.lit(float(o)) for o in offsets])[F.col("grid_index")]
    return out.select(F.col("grid_index").cast("int"), offset.alias("offset"), "mu", "rmse", "best")


def sweep_intercept_age(spark: SparkSession, folder: str) -> DataFrame:
    """Age model refitted for 19 intercepts from the train mean - 0.2 to + 0.7."""
    job = RatingsJob.for_folder(spark, folder)
    return _intercept_sweep(job, "sweep_mu_age", [fx.MOVIE, fx.USER, fx.AGE_MEAN], AGE_OFFSETS)


def sweep_intercept_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Four-effect model (genre not added) refitted for 5 intercepts from the train mean + 0.1 to + 0.3."""
    job = RatingsJob.for_folder(spark, folder)
    return _intercept_sweep(job, "sweep_mu_genre", [fx.MOVIE, fx.USER, fx.AGE, fx.GENRE_UNUSED], GENRE_OFFSETS)


def best_of(sweep: DataFrame, column: str) -> DataFrame:
    return sweep.where(F.col("best")).select(column)


# -- final model ---------------------------------------------------------------


def final_validation(spark: SparkSession, folder: str, mu: float = FINAL_MU, lam: float = FINAL_LAMBDA) -> DataFrame:
    """Refit the final model on the development set and score the validation set once; the score is written."""
    job = RatingsJob.for_folder(spark, folder)
    model = job.final_model(mu, lam)
    s = fx.score(model, job.validation)
    out = s.select(F.col("rmse0").alias("rmse"), F.col("n_test").alias("n_validation"), "n_unscored")
    return job.ws.table("final_validation_score", (job.tag, mu, lam), lambda: out).df


def effects_table(model: fx.Model) -> DataFrame:
    """All effects of a model with one grid point as one table keyed by (effect, id, genres)."""
    parts = []
    for t in model.tables:
        key = F.col(t.effect.key)
        if t.effect.key == "genres":
            id_col, genres_col = F.lit(None).cast("bigint"), key.cast("string")
        else:
            id_col, genres_col = key.cast("bigint"), F.lit(None).cast("string")
        parts.append(
            t.df.select(
                F.lit(t.effect.name).alias("effect"),
                id_col.alias("id"),
                genres_col.alias("genres"),
                F.col("n").cast("bigint").alias("n"),
                F.col("v0").alias("value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def final_model_effects(spark: SparkSession, folder: str, mu: float = FINAL_MU, lam: float = FINAL_LAMBDA) -> DataFrame:
    """All effect tables of the final model as one table keyed by (effect, id, genres)."""
    job = RatingsJob.for_folder(spark, folder)
    return job.ws.table("final_model_effects", (job.tag, mu, lam), lambda: effects_table(job.final_model(mu, lam))).df


def predict_ratings(spark: SparkSession, folder: str, mu: float = FINAL_MU, lam: float = FINAL_LAMBDA) -> DataFrame:
    """Final-model prediction for every validation row (repeats kept, unclipped); written."""
    job = RatingsJob.for_folder(spark, folder)
    model = job.final_model(mu, lam)
    rows = job.validation.select("userId", "movieId", "timestamp", "rating", "Age", "genres")
    pred = fx.with_predictions(model, rows).select(
        "userId", "movieId", "timestamp", "rating", F.col("pred0").alias("pred")
    )
    return job.ws.table("validation_predictions", (job.tag, mu, lam), lambda: pred).df


POPULARITY_BINS = 10


def model_residuals_by_stratum(spark: SparkSession, folder: str, mu: float = FINAL_MU, lam: float = FINAL_LAMBDA,
                               bins: int = POPULARITY_BINS) -> DataFrame:
    """Where the final model errs: validation error per star value and per movie-popularity bin.

    A movie's popularity is its number of development ratings (the rows its
    effect was fitted on).  Development movies are numbered ``1..M`` by that
    count, ties by the smaller movieId, and the movie at position ``p`` falls in
    bin ``ceil(bins * p / M)``, so bin 1 holds the least rated tenth.  The
    numbering is a range-partitioned global rank, not a single-task window.

    One grouping-sets aggregate over the written validation predictions gives a
    row per star value (``stratum_kind = 'rating'``) and a row per bin
    (``'popularity'``): the row count ``n``, the rows without a prediction
    (``n_unscored``), and over the scored rows the ``rmse`` and the mean
    residual (rating minus prediction; positive means the model predicts low).
    """
    job = RatingsJob.for_folder(spark, folder)
    pred = predict_ratings(spark, folder, mu, lam)
    per_movie = job.development.groupBy("movieId").agg(F.count(F.lit(1)).alias("n_dev"))

    def store(df: DataFrame, name: str) -> DataFrame:
        return job.ws.table(f"residuals_{name}", (job.tag,), lambda: df).df

    ranked = global_rank(per_movie, [F.asc("n_dev"), F.asc("movieId")], store, "popularity_order")
    n_movies = ranked.count()
    pop = ranked.select("movieId", F.ceil(F.lit(bins) * F.col("pos") / F.lit(n_movies)).cast("int").alias("popularity_bin"))
    pop = job.ws.table("residuals_popularity", (job.tag, bins), lambda: pop)
    rows = lookup(pred, pop.df, ["movieId"], "left", rows=pop.rows)
    resid = F.col("rating") - F.col("pred")
    agg = rows.groupingSets([["rating"], ["popularity_bin"]], "rating", "popularity_bin").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("pred").isNull().cast("long")).alias("n_unscored"),
        F.sqrt(F.avg(resid * resid)).alias("rmse"),
        F.avg(resid).alias("mean_residual"),
    )
    # grouping_id is 1 when only rating is grouped (the bin aggregated away).
    kind = F.when(F.col("gid") == 1, F.lit("rating")).otherwise(F.lit("popularity"))
    return agg.select(kind.alias("stratum_kind"), "rating", "popularity_bin", "n", "n_unscored", "rmse", "mean_residual")


def movie_age_residuals(spark: SparkSession, folder: str, mu: float = FINAL_MU, lam: float = FINAL_LAMBDA) -> DataFrame:
    """Validation error of the final model per release decade and per years from release to rating.

    The age effect measures a movie's age from one fixed year, not from the
    date of the rating.  If that misses something, the residual drifts with the
    years between release and rating (``years_since_release``: UTC year of the
    rating minus the release year).  One grouping-sets aggregate over the
    written validation predictions gives a row per ``release_decade``
    (``stratum_kind = 'release_decade'``) and a row per ``years_since_release``
    (``'years_since_release'``), with ``n``, ``n_unscored`` and, over the
    scored rows, ``rmse`` and ``mean_residual``.  Titles without a year form
    the null group of each kind.
    """
    job = RatingsJob.for_folder(spark, folder)
    pred = predict_ratings(spark, folder, mu, lam)
    years = job.listings.df.select("movieId", "year")
    rows = lookup(pred, years, ["movieId"], "left", rows=job.listings.rows)
    rows = rows.select(
        "rating", "pred",
        (F.floor(F.col("year") / 10) * 10).cast("int").alias("release_decade"),
        (F.year(epoch_to_utc_date("timestamp")) - F.col("year")).cast("int").alias("years_since_release"),
    )
    resid = F.col("rating") - F.col("pred")
    agg = rows.groupingSets([["release_decade"], ["years_since_release"]], "release_decade", "years_since_release").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("pred").isNull().cast("long")).alias("n_unscored"),
        F.sqrt(F.avg(resid * resid)).alias("rmse"),
        F.avg(resid).alias("mean_residual"),
    )
    # grouping_id is 1 when only the decade is grouped.
    kind = F.when(F.col("gid") == 1, F.lit("release_decade")).otherwise(F.lit("years_since_release"))
    return agg.select(kind.alias("stratum_kind"), "release_decade", "years_since_release", "n", "n_unscored", "rmse",
                      "mean_residual")


def user_genre_residuals(spark: SparkSession, folder: str, mu: float = FINAL_MU, lam: float = FINAL_LAMBDA) -> DataFrame:
    """Per user and single genre, what the final model leaves unexplained on the rows it was fitted on.

    For every development row the residual is the rating minus the final
    model's prediction.  Per (user, genre): ``n`` scored rows, the
    ``mean_residual`` and the shrunk ``effect`` ``sum / (n + lam)`` that a
    user-genre term fitted on these residuals would take.  A user whose
    residuals in one genre stay far from zero has a taste the additive model
    cannot express.  Residuals are summed per (user, genre list) with partial
    aggregation before the lists are split, so a heavy user's rows are combined
    map-side and each rating is not copied once per genre before the shuffle.
    """
    job = RatingsJob.for_folder(spark, folder)
    model = job.final_model(mu, lam)
    rows = job.development.select("userId", "movieId", "rating", "Age", "genres")
    pred = fx.with_predictions(model, rows).where(F.col("pred0").isNotNull())
    per_list = pred.groupBy("userId", "genres").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - F.col("pred0")).alias("r")
    )
    pieces = per_list.select("userId", F.explode_outer(split_genres("genres")).alias("genre"), "n", "r")
    per = pieces.groupBy("userId", "genre").agg(F.sum("n").alias("n"), F.sum("r").alias("r"))
    return per.select(
        "userId", "genre", "n", (F.col("r") / F.col("n")).alias("mean_residual"),
        (F.col("r") / (F.col("n") + F.lit(float(lam)))).alias("effect"),
    )


def regularized_effects(spark: SparkSession, folder: str, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Shrunk movie and user effects fitted on the train set for penalty ``lam``; written."""
    if lam < 0:
        raise ValueError("lam must be >= 0")
    job = RatingsJob.for_folder(spark, folder)
    model = job.model("regularized", [fx.MOVIE, fx.USER], [job.mean_train], [lam])
    parts = [
        t.df.select(F.lit(t.effect.name).alias("effect"), F.col(t.effect.key).cast("bigint").alias("id"),
                    F.col("n").cast("bigint").alias("n"), F.col("v0").alias("value"))
        for t in model.tables
    ]
    out = parts[0].unionByName(parts[1])
    return job.ws.table("regularized_effects", (job.tag, lam), lambda: out).df


LEADERBOARD_METHODS = [
    "Just the average",
    "Movie effect Model",
    "Movie + User effect Model",
    "Regularized Movie + User effect Model",
    "Regularized Movie + User + Age effect Model",
    "Reg. Movie + User + Age + Genre effect Model",
    "Reg. Movie + User + Age + Genre effect Model (mu opt)",
    "final model validation",
]


def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """All models in order of construction, with the score as a number and as five-decimal text."""
    scores = [
        model_mean(spark, folder).select("rmse"),
        model_movie(spark, folder).select("rmse"),
        model_movie_user(spark, folder).select("rmse"),
        best_of(sweep_lambda(spark, folder), "rmse"),
        model_age(spark, folder).select("rmse"),
        model_genre(spark, folder).select("rmse"),
        best_of(sweep_intercept_genre(spark, folder), "rmse"),
        final_validation(spark, folder).select("rmse"),
    ]
    # The eight score rows are evaluated together in one job; a method without a score keeps its row.
    parts = [df.select(F.lit(i).cast("int").alias("position"), F.col("rmse")) for i, df in enumerate(scores, start=1)]
    found = reduce(DataFrame.unionByName, parts)
    methods = spark.createDataFrame(list(enumerate(LEADERBOARD_METHODS, start=1)), "position INT, method STRING")
    job = RatingsJob.for_folder(spark, folder)
    board = job.ws.table("leaderboard", (job.tag,), lambda: methods.join(found, "position", "left").select("position", "method", "rmse"))
    # Two names differ only in case, which Spark can write only in a session that tells them apart.
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    rows = session.read.schema(board.df.schema).parquet(board.path)
    return rows.select("position", "method", "rmse", format_fixed("rmse", 5).alias("RMSE")).orderBy("position")


# -- the same models in SQL, for checking against an independent engine ---------

_SQL_KEYS = {"movie": "movieId", "user": "userId", "age": "Age", "genre": "genres"}


def _d(x: float) -> str:
    return f"CAST({float(x)!r} AS DOUBLE)"


def model_sql(effects: list[tuple[str, str, bool]], grid: str, fit_on: str = "train",
              score_on: str = "test", lam_cols: list[str] | None = None) -> str:
    """SQL CTEs ``e1..ek`` (fitted effects per grid point) and ``res`` (scores per grid point).

    ``effects`` lists ``(name, form, added)``; ``grid`` is a query giving
    ``grid_index, mu`` and the penalty columns ``lam_cols`` (one per effect,
    all ``lam`` by default).  Follows the split CTEs of ``SPLITS_SQL``.
    """
    lam_cols = lam_cols or ["lam"] * len(effects)
    carried = ", ".join(f"g.{c}" for c in dict.fromkeys(lam_cols or ["lam"]))
    parts = [f",\ngrid AS ({grid}),\nr0 AS (SELECT f.*, g.grid_index, g.mu, {carried}, f.rating - g.mu AS r "
             f"FROM {fit_on} f CROSS JOIN grid g)"]
    for j, (name, form, _) in enumerate(effects, start=1):
        key = _SQL_KEYS[name]
        num = "sum(r)" if form == "sum" else "avg(r)"
        parts.append(
            f",\ne{j} AS (SELECT grid_index, {key} AS k, count(*) AS n, "
            f"{num} / (count(*) + any_value({lam_cols[j - 1]})) AS v FROM r{j - 1} GROUP BY grid_index, {key})"
        )
        parts.append(
            f",\nr{j} AS (SELECT x.* REPLACE (x.r - e.v AS r) FROM r{j - 1} x JOIN e{j} e "
            f"ON x.grid_index = e.grid_index AND x.{key} IS NOT DISTINCT FROM e.k)"
        )
    joins, terms = [], ["g.mu"]
    for j, (name, _, added) in enumerate(effects, start=1):
        if added:
            key = _SQL_KEYS[name]
            joins.append(f"LEFT JOIN e{j} ON e{j}.grid_index = g.grid_index AND s.{key} IS NOT DISTINCT FROM e{j}.k")
            terms.append(f"e{j}.v")
    parts.append(
        f",\nsc AS (SELECT s.*, g.grid_index, {' + '.join(terms)} AS pred FROM {score_on} s CROSS JOIN grid g "
        + " ".join(joins)
        + ")"
    )
    parts.append(
        ",\nres AS (SELECT grid_index, count(*) AS n_test, count(*) - count(pred) AS n_unscored, "
        "CASE WHEN count(pred) = count(*) AND count(*) > 0 "
        "THEN sqrt(avg(power(rating - pred, 2))) END AS rmse FROM sc GROUP BY grid_index)"
    )
    return "".join(parts)


_TRAIN_MEAN = "(SELECT avg(rating) FROM train)"


def _single_sql(effects, lam: float) -> str:
    from biaslens.plans.job import SPLITS_SQL

    grid = f"SELECT 0 AS grid_index, {_TRAIN_MEAN} AS mu, {_d(lam)} AS lam"
    return (SPLITS_SQL + model_sql(effects, grid)
            + "\nSELECT rmse, mu, n_test, n_unscored FROM res JOIN grid USING (grid_index)")


# Scores of the models on the test split.
MODEL_MEAN_SQL = _single_sql([], 0.0)
MODEL_MOVIE_SQL = _single_sql([("movie", "sum", True)], 0.0)
MODEL_MOVIE_USER_SQL = _single_sql([("movie", "sum", True), ("user", "sum", True)], 0.0)
MODEL_REGULARIZED_SQL = _single_sql([("movie", "sum", True), ("user", "sum", True)], DEFAULT_LAMBDA)
MODEL_AGE_SQL = _single_sql([("movie", "sum", True), ("user", "sum", True), ("age", "mean", True)], DEFAULT_LAMBDA)
MODEL_GENRE_SQL = _single_sql(
    [("movie", "sum", True), ("user", "sum", True), ("age", "sum", True), ("genre", "sum", False)], DEFAULT_LAMBDA
)
MODEL_GENRE_WITH_GENRE_EFFECT_SQL = _single_sql(
    [("movie", "sum", True), ("user", "sum", True), ("age", "sum", True), ("genre", "sum", True)], DEFAULT_LAMBDA
)

_BEST = "(row_number() OVER (ORDER BY rmse IS NULL, rmse, grid_index) = 1 AND rmse IS NOT NULL) AS best"


def _sweep_lambda_sql() -> str:
    from biaslens.plans.job import SPLITS_SQL

    grid = f"SELECT i AS grid_index, {_TRAIN_MEAN} AS mu, CAST(0.25 AS DOUBLE) * i AS lam FROM range(41) t(i)"
    return (SPLITS_SQL + model_sql([("movie", "sum", True), ("user", "sum", True)], grid)
            + f"\nSELECT CAST(grid_index AS INTEGER) AS grid_index, lam, rmse, {_BEST} FROM res JOIN grid USING (grid_index)")


def _sweep_penalty_pairs_sql() -> str:
    from biaslens.plans.job import SPLITS_SQL

    n = len(PENALTY_STEPS)
    grid = (f"SELECT a.i * {n} + b.j AS grid_index, {_TRAIN_MEAN} AS mu, CAST(a.i AS DOUBLE) AS lam_movie, "
            f"CAST(b.j AS DOUBLE) AS lam_user FROM range({n}) a(i) CROSS JOIN range({n}) b(j)")
    return (SPLITS_SQL + model_sql([("movie", "sum", True), ("user", "sum", True)], grid,
                                   lam_cols=["lam_movie", "lam_user"])
            + f"\nSELECT CAST(grid_index AS INTEGER) AS grid_index, lam_movie, lam_user, rmse, {_BEST} "
            "FROM res JOIN grid USING (grid_index)")


def _sweep_mu_sql(effects, start: float, step: float, n: int) -> str:
    from biaslens.plans.job import SPLITS_SQL

    grid = (f"SELECT i AS grid_index, {_d(start)} + {_d(step)} * i AS \"offset\", "
            f"{_TRAIN_MEAN} + ({_d(start)} + {_d(step)} * i) AS mu, {_d(DEFAULT_LAMBDA)} AS lam FROM range({n}) t(i)")
    return (SPLITS_SQL + model_sql(effects, grid)
            + f"\nSELECT CAST(grid_index AS INTEGER) AS grid_index, \"offset\", mu, rmse, {_BEST} "
            "FROM res JOIN grid USING (grid_index)")


# Tuning curves.
SWEEP_LAMBDA_SQL = _sweep_lambda_sql()
SWEEP_PENALTY_PAIRS_SQL = _sweep_penalty_pairs_sql()
SWEEP_INTERCEPT_AGE_SQL = _sweep_mu_sql(
    [("movie", "sum", True), ("user", "sum", True), ("age", "mean", True)], -0.2, 0.05, 19
)
SWEEP_INTERCEPT_GENRE_SQL = _sweep_mu_sql(
    [("movie", "sum", True), ("user", "sum", True), ("age", "sum", True), ("genre", "sum", False)], 0.1, 0.05, 5
)


def _final_sql(select: str) -> str:
    from biaslens.plans.job import SPLITS_SQL

    grid = f"SELECT 0 AS grid_index, {_d(FINAL_MU)} AS mu, {_d(FINAL_LAMBDA)} AS lam"
    effects = [("movie", "sum", True), ("user", "sum", True), ("age", "sum", True), ("genre", "sum", False)]
    return SPLITS_SQL + model_sql(effects, grid, fit_on="development", score_on="validation") + "\n" + select


# The final model refitted on development and scored on validation.
FINAL_VALIDATION_SQL = _final_sql("SELECT rmse, n_test AS n_validation, n_unscored FROM res")
FINAL_MODEL_EFFECTS_SQL = _final_sql(
    "SELECT 'movie' AS effect, CAST(k AS BIGINT) AS id, CAST(NULL AS VARCHAR) AS genres, n, v AS value FROM e1 "
    "UNION ALL SELECT 'user', CAST(k AS BIGINT), NULL, n, v FROM e2 "
    "UNION ALL SELECT 'age', CAST(k AS BIGINT), NULL, n, v FROM e3 "
    "UNION ALL SELECT 'genre', NULL, k, n, v FROM e4"
)
PREDICT_RATINGS_SQL = _final_sql('SELECT userId, movieId, "timestamp", rating, pred FROM sc')

MODEL_RESIDUALS_BY_STRATUM_SQL = _final_sql(f""",
pop AS (SELECT movieId, count(*) AS n_dev FROM development GROUP BY movieId),
dec AS (SELECT movieId,
               CAST(({POPULARITY_BINS} * row_number() OVER (ORDER BY n_dev, movieId) + (SELECT count(*) FROM pop) - 1)
                    // (SELECT count(*) FROM pop) AS INTEGER) AS popularity_bin
        FROM pop),
x AS (SELECT s.rating, s.pred, d.popularity_bin FROM sc s LEFT JOIN dec d ON s.movieId = d.movieId)
SELECT 'rating' AS stratum_kind, rating, CAST(NULL AS INTEGER) AS popularity_bin, count(*) AS n,
       count(*) - count(pred) AS n_unscored, sqrt(avg(power(rating - pred, 2))) AS rmse,
       avg(rating - pred) AS mean_residual
FROM x GROUP BY rating
UNION ALL
SELECT 'popularity', NULL, popularity_bin, count(*), count(*) - count(pred), sqrt(avg(power(rating - pred, 2))),
       avg(rating - pred)
FROM x GROUP BY popularity_bin""")

MOVIE_AGE_RESIDUALS_SQL = _final_sql(""",
x AS (SELECT rating, pred, CAST(floor((2020 - Age) / 10) * 10 AS INTEGER) AS release_decade,
             CAST(year(make_date(1970, 1, 1) + CAST(floor("timestamp" / 86400) AS INTEGER)) - (2020 - Age) AS INTEGER)
               AS years_since_release
      FROM sc)
SELECT 'release_decade' AS stratum_kind, release_decade, CAST(NULL AS INTEGER) AS years_since_release, count(*) AS n,
       count(*) - count(pred) AS n_unscored, sqrt(avg(power(rating - pred, 2))) AS rmse,
       avg(rating - pred) AS mean_residual
FROM x GROUP BY release_decade
UNION ALL
SELECT 'years_since_release', NULL, years_since_release, count(*), count(*) - count(pred),
       sqrt(avg(power(rating - pred, 2))), avg(rating - pred)
FROM x GROUP BY years_since_release""")


def _user_genre_residuals_sql() -> str:
    from biaslens.plans.job import SPLITS_SQL

    grid = f"SELECT 0 AS grid_index, {_d(FINAL_MU)} AS mu, {_d(FINAL_LAMBDA)} AS lam"
    effects = [("movie", "sum", True), ("user", "sum", True), ("age", "sum", True), ("genre", "sum", False)]
    return SPLITS_SQL + model_sql(effects, grid, fit_on="development", score_on="development") + f""",
pieces AS (
  SELECT userId, unnest(CASE WHEN genres IS NULL THEN [NULL] ELSE string_split(genres, '|') END) AS genre,
         rating - pred AS r
  FROM sc WHERE pred IS NOT NULL)
SELECT userId, genre, count(*) AS n, avg(r) AS mean_residual, sum(r) / (count(*) + {_d(FINAL_LAMBDA)}) AS effect
FROM pieces GROUP BY userId, genre"""


USER_GENRE_RESIDUALS_SQL = _user_genre_residuals_sql()

REGULARIZED_EFFECTS_SQL = _single_sql([("movie", "sum", True), ("user", "sum", True)], DEFAULT_LAMBDA).rsplit(
    "\nSELECT rmse", 1
)[0] + (
    "\nSELECT 'movie' AS effect, CAST(k AS BIGINT) AS id, n, v AS value FROM e1 "
    "UNION ALL SELECT 'user', CAST(k AS BIGINT), n, v FROM e2"
)


def _leaderboard_sql() -> str:
    sources = [
        MODEL_MEAN_SQL,
        MODEL_MOVIE_SQL,
        MODEL_MOVIE_USER_SQL,
        SWEEP_LAMBDA_SQL,
        MODEL_AGE_SQL,
        MODEL_GENRE_SQL,
        SWEEP_INTERCEPT_GENRE_SQL,
        FINAL_VALIDATION_SQL,
    ]
    rows = []
    for i, (method, sql) in enumerate(zip(LEADERBOARD_METHODS, sources), start=1):
        where = " WHERE best" if "best" in sql.rsplit("SELECT", 1)[-1] else ""
        rows.append(f"SELECT {i} AS position, '{method}' AS method, (SELECT rmse FROM ({sql}) q{where}) AS rmse")
    return (
        "SELECT CAST(position AS INTEGER) AS position, method, rmse, "
        "CASE WHEN rmse IS NOT NULL THEN printf('%.5f', round(rmse, 5)) END AS RMSE FROM ("
        + " UNION ALL ".join(rows)
        + ")"
    )


# The leaderboard of all models.
LEADERBOARD_SQL = _leaderboard_sql()
