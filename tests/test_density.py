"""Kernel density estimates against a direct numpy evaluation."""

import math

import numpy as np
from pyspark.sql import functions as F

from runqc.operators.density import bandwidth_stats, binned_kde, kde


def _reference(x, steps=200):
    x = np.asarray(x, dtype=float)
    n = len(x)
    sd = x.std(ddof=1)
    q1, q3 = np.percentile(x, [25, 75])
    s = min(sd, (q3 - q1) / 1.34)
    if s <= 0:
        s = sd if sd != 0 else (abs(q1) if q1 != 0 else 1.0)
    h = 1.06 * s * n ** (-0.2)
    grid = x.min() + np.arange(steps) * (x.max() - x.min()) / (steps - 1)
    dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
    return h, grid, dens


def _values(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(100, 15, 700).round(3)
    b = np.concatenate([rng.normal(5, 1, 300), [0.1, 0.1, 90.0]]).round(3)
    rows = [("A", float(v)) for v in a] + [("B", float(v)) for v in b] + [("C", 1.0)]
    return spark.createDataFrame(rows, "label string, value double"), {"A": a, "B": b}


def test_exact_kde_matches_numpy(spark):
    df, groups = _values(spark)
    got = kde(df, ["label"], "value", 200).toPandas()
    assert set(got["label"]) == {"A", "B"}
    for label, x in groups.items():
        h, grid, dens = _reference(x)
        g = got[got.label == label].sort_values("grid_index")
        assert np.allclose(g["bandwidth"], h)
        assert np.allclose(g["grid_value"], grid)
        assert np.allclose(g["density"], dens, rtol=1e-9, atol=1e-12)
        assert (g["n"] == len(x)).all()


def test_binned_kde_within_one_percent_of_peak(spark):
    df, groups = _values(spark)
    got = binned_kde(df, ["label"], "value", 200).toPandas()
    for label, x in groups.items():
        h, grid, dens = _reference(x)
        g = got[got.label == label].sort_values("grid_index")
        assert np.allclose(g["bandwidth"], h)
        assert np.max(np.abs(g["density"].to_numpy() - dens)) <= 0.01 * dens.max()


def test_bandwidth_falls_back_when_spread_is_zero(spark):
    df = spark.createDataFrame([("Z", 4.0)] * 5 + [("Z", 4.0)], "label string, value double")
    row = bandwidth_stats(df, ["label"]).first()
    assert math.isclose(row["bandwidth"], 1.06 * 4.0 * 6 ** (-0.2))
    assert row["n"] == 6 and df.where(F.col("label") == "Z").count() == 6
