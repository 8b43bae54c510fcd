"""Approximate and iterative reports against brute-force answers on small or built inputs.

Built rows are made up for the test.
"""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from runqc.operators import metrics, models, quality, runs, samples
from runqc.plans import jobs
from runqc.schema import TABLES
from runqc.warehouse import Warehouse


def _clip(values, k=3.0):
    x = np.asarray(values, dtype=float)
    passes = 0
    while True:
        passes += 1
        m, s = x.mean(), x.std(ddof=1)
        keep = np.abs(x - m) <= k * s
        if keep.all() or keep.sum() < 3:
            x = x[keep] if not keep.all() else x
            break
        x = x[keep]
    return x.mean(), x.std(ddof=1), len(x), passes


def test_sigma_clipping_matches_brute_force(spark, small):
    got = jobs.sigma_clipped_control_limits(spark, small).toPandas()
    wh = Warehouse(spark, small)
    vals = (
        quality.run_values(wh, ["sequencing_chemistry_id"])
        .where(F.col("sequencing_chemistry_id").isNotNull())
        .toPandas()
    )
    checked = 0
    for (chem, label), g in vals.groupby(["sequencing_chemistry_id", "metric_label"]):
        if len(g) < 2:
            continue
        mean, sd, kept, passes = _clip(g["value"].to_numpy())
        row = got[(got.sequencing_chemistry_id == chem) & (got.metric_label == label)].iloc[0]
        assert row["kept"] == kept and row["iterations"] == passes
        assert math.isclose(row["mean"], mean, rel_tol=1e-9)
        if kept > 1:
            assert math.isclose(row["sd"], sd, rel_tol=1e-9)
            assert math.isclose(row["upper"], mean + 3 * sd, rel_tol=1e-9)
        checked += 1
    assert checked == len(got) and checked > 0


def test_approx_quantiles_are_group_values_within_one_percent_of_rank(spark, small):
    got = jobs.approx_metric_quantiles(spark, small).toPandas()
    wh = Warehouse(spark, small)
    vals = quality.run_values(wh, ["run_description"]).where(F.col("run_description").isNotNull()).toPandas()
    for (proto, label), g in vals.groupby(["run_description", "metric_label"]):
        x = np.sort(g["value"].to_numpy())
        n = len(x)
        row = got[(got.run_description == proto) & (got.metric_label == label)].iloc[0]
        assert row["n"] == n
        for col, p in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            v = row[col]
            assert v in set(x)
            lo, hi = np.searchsorted(x, v, "left"), np.searchsorted(x, v, "right")
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_approx_distinct_samples_within_five_percent(spark, small):
    got = jobs.approx_distinct_samples(spark, small).toPandas()
    raw = pd.read_parquet(os.path.join(small, "sample_bioinfo_analyses_qc.parquet"))
    raw["year"] = pd.to_datetime(raw["day_id"]).dt.year
    exact = raw.groupby(["year", "library_id"]).agg(samples=("sample_id", "nunique"), analyses=("sample_id", "size"))
    merged = got.merge(exact.reset_index(), on=["year", "library_id"], suffixes=("", "_exact"))
    assert len(merged) == len(exact) == len(got)
    assert (merged["analyses"] == merged["analyses_exact"]).all()
    assert (abs(merged["samples"] - merged["samples_exact"]) <= 0.05 * merged["samples_exact"]).all()


def test_approx_cohort_position_within_a_hundredth(spark, small):
    wh = Warehouse(spark, small)
    exact = runs.cohort_position_all_runs(wh).toPandas()
    approx = runs.approx_cohort_position(wh).toPandas()
    merged = exact.merge(approx, on=["run_id", "metric_label"], suffixes=("", "_a"))
    assert len(merged) == len(exact) == len(approx)
    assert (merged["n"] == merged["n_a"]).all()
    assert np.allclose(merged["own_value"], merged["own_value_a"])
    assert (abs(merged["at_or_below"] - merged["at_or_below_a"]) <= 0.01).all()


def test_binned_density_close_to_exact_for_every_label(spark, small):
    wh = Warehouse(spark, small)
    values = metrics.metric_values(wh)
    from runqc.operators.density import binned_kde, kde

    exact = kde(values, ["metric_label"]).toPandas()
    binned = binned_kde(values, ["metric_label"]).toPandas()
    merged = exact.merge(binned, on=["metric_label", "grid_index"], suffixes=("", "_b"))
    assert len(merged) == len(exact) == len(binned)
    peak = merged.groupby("metric_label")["density"].transform("max")
    assert (abs(merged["density"] - merged["density_b"]) <= 0.01 * peak).all()
    assert np.allclose(merged["bandwidth"], merged["bandwidth_b"])


def test_sample_profile_reads_back_to_stored_values(spark, small):
    got = jobs.sample_profile(spark, small).toPandas()
    raw = pd.read_parquet(os.path.join(small, "sample_bioinfo_analyses_qc.parquet"))
    raw = raw[raw.sample_id == samples.POSITIVE_CONTROL]
    assert len(got) == 18 * len(raw)
    for rec in got.itertuples(index=False):
        stored = raw[(raw.run_id == rec.run_id) & (raw.library_id == rec.library_id)].iloc[0][rec.field]
        if stored is None or (isinstance(stored, float) and math.isnan(stored) and rec.value is None):
            assert rec.value in (None, "NaN")
        elif isinstance(stored, float) and math.isnan(stored):
            assert rec.value == "NaN"
        else:
            assert float(rec.value) == float(stored)


def _series_warehouse(spark, path):
    """A made-up warehouse: one instrument whose yield steps up from 100 to 130 on 2024-07-01."""
    rng = np.random.default_rng(5)
    wh = Warehouse(spark, path)
    wh.create("qc_metric_definitions", spark.createDataFrame(
        [("Y", "yield", "run", "Gb", "number", None, None)], TABLES["qc_metric_definitions"].schema))
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(365)]
    runs_rows, metric_rows = [], []
    for i, d in enumerate(days):
        run = f"R{i:04d}"
        runs_rows.append((run, "/f", "P", d, "I1", "ILLUMINA", "C1", None, None, 100, 4))
        level = 100.0 if d < dt.date(2024, 7, 1) else 130.0
        metric_rows.append((run, d, "Y", float(level + rng.normal(0, 3))))
    wh.create("sequencing_run", spark.createDataFrame(runs_rows, TABLES["sequencing_run"].schema))
    wh.create("sequencing_qc_metrics", spark.createDataFrame(metric_rows, TABLES["sequencing_qc_metrics"].schema))
    return wh


def test_change_point_found_at_the_step(spark, scratch):
    wh = _series_warehouse(spark, scratch)
    got = quality.instrument_change_points(wh).toPandas()
    assert len(got) >= 1
    first = got.sort_values("z_score", ascending=False).iloc[0]
    assert abs((first["change_day"] - dt.date(2024, 7, 1)).days) <= 3
    assert first["level_before"] < 105 and first["level_after"] > 125


def test_yield_prediction_covers_every_run_and_holds_out_a_fifth(spark, small):
    got = jobs.yield_prediction(spark, small).toPandas()
    stored = pd.read_parquet(os.path.join(small, "sequencing_run.parquet"))
    assert len(got) == len(stored)
    assert got["predicted"].notna().all() and np.isfinite(got["predicted"]).all()
    share = got.groupby("run_id")["held_out"].first().mean()
    assert 0.1 < share < 0.3
    assert (got.groupby("run_id")["held_out"].nunique() == 1).all()


def test_anomaly_ranking_puts_an_outlier_first(spark, scratch):
    wh = _series_warehouse(spark, scratch)
    extra = spark.createDataFrame([("R0100", dt.date(2024, 4, 10), "Y", 1000.0)], TABLES["sequencing_qc_metrics"].schema)
    wh.append("sequencing_qc_metrics", extra)
    got = models.run_anomaly_scores(wh).orderBy("rank").toPandas()
    assert got.iloc[0]["run_id"] == "R0100"
    assert list(got["rank"]) == list(range(1, len(got) + 1))


def test_clusters_separate_two_families(spark, scratch):
    wh = _series_warehouse(spark, scratch)
    got = models.run_clusters(wh, k=2).toPandas()
    merged = got.assign(after=got["day_id"] >= dt.date(2024, 7, 1))
    purity = merged.groupby("cluster")["after"].agg(lambda s: max(s.mean(), 1 - s.mean()))
    assert (purity > 0.95).all()


def test_training_rows_are_dealt_to_enough_tasks(spark):
    rows = spark.range(0, 1000, numPartitions=1).selectExpr("string(id) AS run_id", "DATE'2026-01-02' AS day_id")
    spread = models._spread(rows, rows_per_task=100)
    assert spread.rdd.getNumPartitions() == 10 and spread.count() == 1000
    assert models._spread(rows).rdd.getNumPartitions() == 1
