"""Additive bias models: sequential shrunk effects, prediction and RMSE.

A model predicts ``mu + e_1[key_1] + e_2[key_2] + ...``.  Effects are fitted
once each, in order, on the residual the earlier ones leave::

    e_j[v] = sum(r_j) / (n + lam)          ("sum" form)
    e_j[v] = mean(r_j) / (n + lam)         ("mean" form)
    r_j    = rating - mu - e_1 - ... - e_(j-1)

over the ``n`` training rows whose key is ``v``.  The order matters, so this is
not a joint ridge regression and MLlib's estimators cannot stand in for it.

**Grids as columns.**  Tuning sweeps refit the model for many ``(mu, lam)``
pairs.  Instead of one job per pair, every table has one value column per
grid point (``v0 .. v{G-1}``): each training row is read once per effect and
feeds the sums of all grid points in the same hash aggregate.  The plan does not
grow with ``G``.  Written and looked up are only ``n`` and the sums, of which
there are as many as grid points that differ before the effect: a single one for
the first effect.  Values are computed from them where they are needed.

**Few passes over the ratings.**  Each effect is one grouped aggregate over the
training rows joined to the earlier effects.  Effect tables are written, so
their row counts are known and a lookup is broadcast only when it provably
fits.  When a lookup is too large to broadcast (user effects on a big table),
the shuffle join is done once, on rows that carry their keys and rating but no
value per grid point, and the rows are immediately compacted to the
keys of the remaining effects (for example ``(Age, genres)``), a table that is
tiny compared with the ratings; later effects are fitted from it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biaslens.operators.joins import BROADCAST_TIMES, fits_broadcast, lookup_all

SUM = "sum"
MEAN = "mean"


@dataclass(frozen=True)
class Effect:
    """One effect: its name, key column, numerator form, and whether predictions add it."""

    name: str
    key: str
    form: str = SUM
    added: bool = True
    null_safe: bool = False


MOVIE = Effect("movie", "movieId")
USER = Effect("user", "userId")
AGE = Effect("age", "Age", null_safe=True)
AGE_MEAN = Effect("age", "Age", form=MEAN, null_safe=True)
GENRE = Effect("genre", "genres", null_safe=True)
GENRE_UNUSED = Effect("genre", "genres", null_safe=True, added=False)


@dataclass
class EffectTable:
    """A fitted effect: ``n`` and the sums ``_S0, _S1, ..`` per key, and how grid points turn them into values.

    ``numerators`` has, per grid point, the number of its sum and an intercept still to be taken off each row.
    """

    effect: Effect
    sums: DataFrame
    rows: int | None
    numerators: list[tuple[int, float | None]]
    penalties: list[float]

    def value(self, g: int, prefix: str = "") -> Column:
        """The effect at grid point ``g``, from columns of ``sums`` that got ``prefix``."""
        n, (d, mu) = F.col(f"{prefix}n"), self.numerators[g]
        left = F.col(f"{prefix}_S{d}") if mu is None else F.col(f"{prefix}_S{d}") - n * F.lit(mu)
        return (left if self.effect.form == SUM else left / n) / (n + F.lit(self.penalties[g]))

    @property
    def df(self) -> DataFrame:
        """The key, ``n`` and one value per grid point (``v0 .. v{G-1}``)."""
        return self.sums.select(self.effect.key, "n", *[self.value(g).alias(f"v{g}") for g in range(len(self.penalties))])

    def lookup(self, prefix: str) -> tuple[DataFrame, str, bool, int | None]:
        """The sums as a table for ``lookup_all``, with ``prefix`` before the names of ``n`` and the sums."""
        named = [F.col(c).alias(f"{prefix}{c}") for c in self.sums.columns if c != self.effect.key]
        return self.sums.select(self.effect.key, *named), self.effect.key, self.effect.null_safe, self.rows


@dataclass
class Model:
    """A fitted model: intercepts and penalties per grid point, and its effect tables."""

    mus: list[float]
    lams: list[float | tuple[float, ...]]
    tables: list[EffectTable] = field(default_factory=list)

    @property
    def grid_size(self) -> int:
        return len(self.mus)


Store = Callable[[DataFrame, str], tuple[DataFrame, int | None]]


def _no_store(df: DataFrame, name: str) -> tuple[DataFrame, int | None]:
    return df, None


def penalty(lam: float | tuple[float, ...], j: int) -> float:
    """The penalty of effect ``j`` at a grid point: shared, or the ``j``-th of a per-effect tuple."""
    return float(lam[j]) if isinstance(lam, (tuple, list)) else float(lam)


def fit(
    train: DataFrame,
    effects: list[Effect],
    mus: list[float],
    lams: list[float | tuple[float, ...]],
    store: Store | None = None,
) -> Model:
    """Fit ``effects`` in order for every grid point ``(mus[g], lams[g])``.

    ``lams[g]`` is one penalty for every effect, or a tuple with one penalty
    per effect (in the order of ``effects``).
    ``train`` needs the effect key columns and ``rating``.  ``store(df, name)``
    writes an intermediate table and returns it with its row count; without it
    tables stay lazy.  Grid points that agree so far share one column
    of residuals, so a sweep of one penalty reads a single column for the first effect.
    """
    if len(mus) != len(lams):
        raise ValueError("mus and lams must have the same length")
    store = store or _no_store
    G = len(mus)
    # The residual column of each grid point, and one grid point that stands for each column.
    shared = list(dict.fromkeys(map(float, mus)))
    column = [shared.index(float(mu)) for mu in mus]
    points = [column.index(d) for d in range(len(shared))]
    keys = list(dict.fromkeys(e.key for e in effects))
    base = train.select(*keys, F.lit(1).cast("long").alias("_w"), "rating")
    # What the fitted effects leave of a row of ``base`` joined to the tables of ``pending``, per grid point.
    left = [F.col("rating") - F.lit(float(mu)) for mu in mus]
    pending: list[tuple[DataFrame, str, bool, int | None]] = []

    def residuals(keys: list[str]) -> DataFrame:
        return lookup_all(base, pending).select(*keys, "_w", *[left[g].alias(f"_s{d}") for d, g in enumerate(points)])

    model = Model(list(map(float, mus)), [tuple(map(float, x)) if isinstance(x, (tuple, list)) else float(x) for x in lams])
    for j, eff in enumerate(effects):
        if j == 0:
            # Intercepts are taken off the sum, so that one sum serves all of them.
            rows, sums = base, [F.sum("rating").alias("_S0")]
            numerators = [(0, float(mu)) for mu in mus]
        else:
            rows, sums = residuals([eff.key]), [F.sum(f"_s{d}").alias(f"_S{d}") for d in range(len(points))]
            numerators = [(d, None) for d in column]
        agg = rows.groupBy(eff.key).agg(F.sum("_w").alias("n"), *sums)
        table = EffectTable(eff, *store(agg, f"effect_{eff.name}"), numerators, [penalty(lam, j) for lam in lams])
        model.tables.append(table)
        remaining = list(dict.fromkeys(e.key for e in effects[j + 1 :]))
        if not remaining:
            break
        states = [(column[g], penalty(lams[g], j)) for g in range(G)]
        shared = list(dict.fromkeys(states))
        column = [shared.index(state) for state in states]
        points = [column.index(d) for d in range(len(shared))]
        pending.append(table.lookup(f"_e{j}"))
        left = [left[g] - F.col("_w") * table.value(g, f"_e{j}") for g in range(G)]
        if not fits_broadcast(pending[-1][0], table.rows, BROADCAST_TIMES):
            # This join shuffles the rows: compact them to the keys of the remaining
            # effects so later effects never repeat it.
            cells = residuals(remaining).groupBy(*remaining).agg(
                F.sum("_w").alias("_w"), *[F.sum(f"_s{d}").alias(f"_s{d}") for d in range(len(points))]
            )
            base, _ = store(cells, f"cells_after_{eff.name}")
            left, pending = [F.col(f"_s{column[g]}") for g in range(G)], []
    return model


def with_predictions(model: Model, rows: DataFrame) -> DataFrame:
    """Add ``pred0 .. pred{G-1}``: the intercept plus every added effect.

    A key with no fitted effect gives a null prediction; predictions are not clipped.
    """
    tables, preds = [], [F.lit(mu) for mu in model.mus]
    for j, t in enumerate(model.tables):
        if not t.effect.added:
            continue
        tables.append(t.lookup(f"_p{j}"))
        preds = [pred + t.value(g, f"_p{j}") for g, pred in enumerate(preds)]
    out = lookup_all(rows, tables)
    keep = [c for c in rows.columns]
    return out.select(*keep, *[pred.alias(f"pred{g}") for g, pred in enumerate(preds)])


def score(model: Model, test: DataFrame) -> DataFrame:
    """One row: ``n_test``, ``n_unscored`` and ``rmse0 .. rmse{G-1}``.

    An RMSE is null when any prediction is null (or there are no test rows).
    """
    pred = with_predictions(model, test.select("rating", *{t.effect.key for t in model.tables if t.effect.added}))
    G = model.grid_size
    agg = pred.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("pred0").isNull()).alias("n_unscored"),
        *[F.sum((F.col("rating") - F.col(f"pred{g}")) ** 2).alias(f"_sse{g}") for g in range(G)],
    )
    ok = (F.col("n_unscored") == 0) & (F.col("n_test") > 0)
    return agg.select(
        "n_test",
        "n_unscored",
        *[F.when(ok, F.sqrt(F.col(f"_sse{g}") / F.col("n_test"))).alias(f"rmse{g}") for g in range(G)],
    )
