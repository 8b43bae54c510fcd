"""Header contracts, conformance, casts, defaults and reference checks.

The rows and file names are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from runqc.operators import validate


def _headers(spark, rows):
    return spark.createDataFrame(rows, "source_file string, header array<string>")


def test_contract_verdicts(spark):
    heads = _headers(
        spark,
        [
            ("missing.csv", None),
            ("good.csv", ["run_id", "run_folder", "run_description", "day_id", "instrument_id", "platform_id",
                          "sequencing_chemistry_id", "flowcell_part_number", "reagent_kit_part_number",
                          "num_cycles", "num_samples"]),
            ("short.csv", ["run_id", "day_id"]),
        ],
    )
    got = {r["source_file"]: r["verdict"] for r in validate.check_contract("sequencing_run", heads).collect()}
    assert got == {"missing.csv": "missing_file", "good.csv": "ok", "short.csv": "missing_headers"}


def test_contract_strict_refuses_extra_headers(spark):
    contract = {"runs": ["run_id"]}
    heads = _headers(spark, [("x.csv", ["run_id", "extra_col"])])
    lenient = validate.check_contract("runs", heads, contract, strict=False).first()
    strict = validate.check_contract("runs", heads, contract, strict=True).first()
    assert lenient["verdict"] == "ok" and list(lenient["extra"]) == ["extra_col"]
    assert strict["verdict"] == "extra_headers"
    other = validate.check_contract("samples", heads, contract).first()
    assert other["verdict"] == "table_not_in_contract"
    unknown = validate.check_contract("nope", heads, {"nope": ["a"]}).first()
    assert unknown["verdict"] == "unknown_table"


def test_conform_columns(spark):
    df = spark.createDataFrame([("R1", "x", "2026-01-01")], "run_id string, extra string, day_id string")
    assert validate.conform_columns(df, "sequencing_run").columns == ["run_id", "day_id"]
    with pytest.raises(ValueError, match="extra"):
        validate.conform_columns(df, "sequencing_run", strict=True)


def test_cast_to_schema_lists_bad_columns(spark):
    df = spark.createDataFrame(
        [("f", 1, "2026-7-4", "1d", ""), ("f", 2, "2026-01-02", " 12 ", "-")],
        "source_file string, line_no int, day_id string, num_cycles string, num_samples string",
    )
    got = validate.cast_to_schema(df, "sequencing_run").orderBy("line_no").collect()
    assert list(got[0]["bad_columns"]) == ["day_id", "num_cycles"] and got[0]["num_samples"] is None
    assert list(got[1]["bad_columns"]) == ["num_samples"] and got[1]["num_cycles"] == 12


def test_apply_defaults_fills_only_absent_columns(spark):
    df = spark.createDataFrame([("M1", None, None, None)], "metric_id string, metric_name string, unit string, platform_id string")
    row = validate.apply_defaults(df, "qc_metric_definitions").first()
    assert row["scope"] == "run" and row["value_type"] == "number" and row["description"] is None
    assert row["metric_name"] is None


def test_check_not_null_lists_missing_in_order(spark):
    df = spark.createDataFrame(
        [("f", 1, "", "x", None, " "), ("f", 2, "R", "x", "2026-01-01", "ILLUMINA")],
        "source_file string, line_no int, run_id string, run_folder string, day_id string, platform_id string",
    )
    got = validate.check_not_null(df).collect()
    assert len(got) == 1 and list(got[0]["missing"]) == ["run_id", "day_id"]
    assert df.where(F.col("platform_id") == " ").count() == 1
