"""Column functions: strict parsing, blanks, labels, rounding and file names."""

import math

import numpy as np

from pyspark.sql import functions as F

from runqc.functions import (
    blank_to_null,
    chemistry_label,
    metric_column_name,
    metric_label,
    numeric_value,
    parse_date,
    parse_double,
    parse_int,
    round_metric,
)


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_date_accepts_only_real_iso_dates(spark):
    got = _one(spark, parse_date, ["2026-01-02", "2026-02-30", "2026-7-4", "11/03/2026", "2026", "2026-01-02 x", None])
    assert [str(v) if v else None for v in got] == ["2026-01-02", None, None, None, None, None, None]


def test_parse_int_allows_spaces_and_sign_within_32_bits(spark):
    got = _one(spark, parse_int, [" 151 ", "-3", "+7", "151.0", "1d", "-", "99999999999", "2147483647", "2147483648"])
    assert got == [151, -3, 7, None, None, None, None, 2147483647, None]


def test_parse_double_accepts_decimals_exponents_and_nan(spark):
    got = _one(spark, parse_double, [" 97.5", "1e3", "-0", "NaN", "nan", "97,5", "n/a", "1d", "", None])
    assert got[:3] == [97.5, 1000.0, 0.0]
    assert math.isnan(got[3]) and math.isnan(got[4])
    assert got[5:] == [None, None, None, None, None]


def test_blank_to_null_keeps_spaces_and_text(spark):
    assert _one(spark, blank_to_null, ["", " ", "NaN", "n/a", None]) == [None, " ", "NaN", "n/a", None]


def test_round_metric_is_half_to_even(spark):
    values = [1.015, 2.675, 0.125, 0.375, 1.005, -2.5, 12345.678]
    got = _one(spark, round_metric, values + [None], "double")
    assert got[0] == 1.01 and got[2] == 0.12 and got[-1] is None
    assert got[:-1] == [float(np.round(v, 2)) for v in values]


def test_numeric_value_reads_nan_as_missing(spark):
    assert _one(spark, numeric_value, [float("nan"), 1.5, None], "double") == [None, 1.5, None]


def test_metric_label_maps_whole_names_only(spark):
    df = spark.createDataFrame(
        [("q30", "A"), ("Q30", "B"), ("q30 ", "C"), (None, "D_ID"), ("yield", "E")], "metric_name string, metric_id string"
    )
    got = [r[0] for r in df.select(metric_label()).collect()]
    assert got == ["% Q30 Reads", "Q30", "q30 ", "D_ID", "Yield (Gb)"]


def test_metric_column_names(spark):
    labels = ["Yield (Gb)", "% ≥Q30 (read 1)", "Loading %", "Low quality ", "% bases ≥ Q20"]
    got = _one(spark, metric_column_name, labels)
    assert got == ["m_yield_gb", "m_pct_ge_q30_read_1", "m_loading_pct", "m_low_quality", "m_pct_bases_ge_q20"]


def test_chemistry_label_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("FC", "KIT"), ("FC", None)], "f string, k string")
    assert [r[0] for r in df.select(chemistry_label("f", "k")).collect()] == ["FC + KIT", None]


def test_display_labels_rename_known_columns_only(spark):
    from runqc.functions import display_labels
    from runqc.schema import RUN_COLUMN_LABELS

    shown = display_labels(spark.createDataFrame([("R1", 5, 1)], "run_id string, num_cycles int, other int"), RUN_COLUMN_LABELS)
    assert shown.columns == ["Run ID", "Number of Cycles", "other"]
    assert tuple(shown.first()) == ("R1", 5, 1)


def test_activity_of_one_selection(spark, small):
    from runqc.plans import jobs

    whole = {tuple(r) for r in jobs.runs_per_protocol(spark, small).where("year = 2024 AND platform_id = 'ILLUMINA'").collect()}
    chosen = jobs.runs_per_protocol(spark, small, year=2024, platform="ILLUMINA").where("year = 2024 AND platform_id = 'ILLUMINA'")
    assert whole and {tuple(r) for r in chosen.collect()} == whole
    total = jobs.activity_totals(spark, small, year=2024).where("year IS NULL AND platform_id IS NULL").first()
    assert tuple(total) == (None, *tuple(jobs.activity_totals(spark, small).where("year = 2024 AND platform_id IS NULL").first())[1:])
