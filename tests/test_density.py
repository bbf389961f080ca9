"""The kernel density against a direct evaluation of every kernel term."""

import math

import numpy as np
import pandas as pd

from biaslens.plans.distributions import kernel_density


def _brute_density(x: np.ndarray, points: int) -> np.ndarray:
    n, sd = len(x), x.std(ddof=1)
    q25, q75 = np.percentile(x, [25, 75])
    iqr = q75 - q25
    h = 0.9 * (sd if iqr == 0 else min(sd, iqr / 1.34)) * n ** (-0.2)
    grid = x.min() + np.arange(points) * ((x.max() - x.min()) / (points - 1))
    terms = np.exp(-(((grid[:, None] - x[None, :]) / h) ** 2) / 2)
    return terms.sum(axis=1) / (n * h * math.sqrt(2 * math.pi))


def test_density_of_many_distinct_values_equals_direct_sum(spark):
    rng = np.random.default_rng(11)
    # Thousands of distinct values, a heavy repeated value and a far outlier whose kernel
    # reaches no grid point but its own end.
    x = np.concatenate([rng.normal(3.5, 1.0, 3000), np.full(500, 4.0), [60.0]])
    df = spark.createDataFrame(pd.DataFrame({"r": x}))
    got = kernel_density(df, "r", points=128).toPandas().sort_values("idx")
    assert list(got["idx"]) == list(range(128))
    np.testing.assert_allclose(got["density"].to_numpy(), _brute_density(x, 128), rtol=1e-9, atol=1e-15)


def test_density_skips_nulls_and_is_empty_for_one_value(spark):
    df = spark.createDataFrame([(2.0,), (None,), (2.0,)], "r DOUBLE")
    assert kernel_density(df, "r").count() == 0
