"""Selections by year, platform, protocol, model and chemistry."""

import datetime as dt

from pyspark.sql import functions as F

from runqc.operators import filters


def _runs(spark):
    rows = [
        ("R1", dt.date(2024, 12, 31), "ILLUMINA", "P", "M1", "FC", "KIT"),
        ("R2", dt.date(2025, 1, 1), "ILLUMINA", "P ", "M1 ", "FC", None),
        ("R3", dt.date(2025, 12, 31), "THERMOFISHER", "Q", "M2", "FC2", "KIT2"),
        ("R4", dt.date(2026, 1, 1), "THERMOFISHER", None, None, None, "KIT2"),
    ]
    schema = "run_id string, day_id date, platform_id string, run_description string, instrument_model string, flowcell_name string, reagent_kit_name string"
    return spark.createDataFrame(rows, schema)


def _ids(df):
    return sorted(r["run_id"] for r in df.collect())


def test_year_bounds_are_inclusive(spark):
    df = _runs(spark)
    assert _ids(filters.filter_year(df, 2025)) == ["R2", "R3"]
    assert _ids(filters.filter_year(df, "2024")) == ["R1"]
    assert _ids(filters.filter_year(df, None)) == ["R1", "R2", "R3", "R4"]
    assert _ids(filters.filter_year_range(df, 2024, 2025)) == ["R1", "R2", "R3"]


def test_exact_text_selections(spark):
    df = _runs(spark)
    assert _ids(filters.filter_platform(df, "ILLUMINA")) == ["R1", "R2"]
    assert _ids(filters.filter_protocol(df, "P")) == ["R1"]
    assert _ids(filters.filter_instrument_model(df, "M1")) == ["R1"]
    assert _ids(filters.filter_chemistry(df, "FC + KIT")) == ["R1"]
    assert _ids(filters.filter_chemistry(df, None)) == ["R1", "R2", "R3", "R4"]


def test_reports_follow_a_selection(spark, small):
    from runqc.plans import jobs

    runs = jobs.protocol_runs(spark, small)
    one = runs.where("run_description IS NOT NULL AND instrument_model IS NOT NULL").orderBy("run_id", "day_id").first()
    selection = {"platform": one["platform_id"], "protocol": one["run_description"], "model": one["instrument_model"]}
    selection["year"] = one["day_id"].year
    expected = runs.where(
        (F.col("platform_id") == one["platform_id"])
        & (F.col("run_description") == one["run_description"])
        & (F.col("instrument_model") == one["instrument_model"])
        & (F.year("day_id") == one["day_id"].year)
    )
    got = jobs.protocol_totals(spark, small, **selection).collect()
    assert [(r["run_description"], r["total_runs"]) for r in got] == [
        (one["run_description"], expected.select("run_id").distinct().count())
    ]


def test_cohort_density_of_a_chosen_metric(spark, small):
    from runqc.plans import jobs

    labels = {r["metric_label"] for r in jobs.metric_labels(spark, small).collect()}
    found = {m: jobs.run_vs_cohort(spark, small, metric=m).select("metric_label").distinct().collect() for m in sorted(labels)[:3]}
    assert any(found.values())
    assert all([r[0] for r in rows] == [m] for m, rows in found.items() if rows)
