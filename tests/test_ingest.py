"""Loading landed rows: classification order, first-wins, pairing, reruns and reports.

All rows here are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from runqc.operators import ingest
from runqc.schema import TABLES
from runqc.warehouse import Warehouse

TS = dt.datetime(2026, 9, 1, 12, 0, 0)


def _warehouse(spark, path):
    wh = Warehouse(spark, path)
    wh.create("instruments", spark.createDataFrame(
        [("I1", "Seq one", "M1", "t", "ILLUMINA")], TABLES["instruments"].schema))
    wh.create("sequencing_chemistry", spark.createDataFrame(
        [("C1", "FC", "p1", "KIT", "p2", "M1")], TABLES["sequencing_chemistry"].schema))
    wh.create("qc_metric_definitions", spark.createDataFrame(
        [("Y", "yield", "run", "Gb", "number", None, None)], TABLES["qc_metric_definitions"].schema))
    wh.create("sequencing_run", spark.createDataFrame(
        [("R0", "/f/R0", "P", dt.date(2026, 1, 1), "I1", "ILLUMINA", "C1", "p1", "p2", 100, 4)],
        TABLES["sequencing_run"].schema))
    wh.create("sequencing_qc_metrics", spark.createDataFrame(
        [("R0", dt.date(2026, 1, 1), "Y", 50.0)], TABLES["sequencing_qc_metrics"].schema))
    return wh


INFO_SCHEMA = (
    "run_id string, run_folder string, run_description string, day_id string, instrument_id string, "
    "platform_id string, sequencing_chemistry_id string, flowcell_part_number string, "
    "reagent_kit_part_number string, num_cycles string, num_samples string, source_file string, "
    "line_no int, landed_at timestamp"
)
METRIC_SCHEMA = (
    "run_id string, day_id string, metric_id string, value_number string, source_file string, "
    "line_no int, landed_at timestamp"
)


def _info(spark):
    def row(run, day, file, line, cycles="100", inst="I1", plat="ILLUMINA", folder="/f"):
        return (run, folder, "P", day, inst, plat, "C1", "p1", "p2", cycles, " 7 ", file, line, TS)

    rows = [
        row("R1", "2026-02-01", "in/b/R1-sequencing-info.csv", 1),
        row("R1", "2026-02-01", "in/a/R1-sequencing-info.csv", 1, cycles="200"),  # earlier file wins
        row("R2", "2026-02-30", "in/a/R2-sequencing-info.csv", 1),  # not a date
        row("R3", "2026-02-03", "in/a/R3-sequencing-info.csv", 1, cycles="151.0"),  # bad count
        row("R4", "2026-02-04", "in/a/R4-sequencing-info.csv", 1, folder=""),  # blank required
        row("R0", "2026-01-01", "in/a/R0-sequencing-info.csv", 1),  # already stored
        row("R5", "2026-02-05", "in/a/R5-sequencing-info.csv", 1, inst="NOPE"),  # unknown instrument
        row("R6", "2019-12-31", "in/a/R6-sequencing-info.csv", 1),  # before the calendar
        row("R7", "2026-02-07", "in/a/R7-sequencing-info.csv", 1, plat="illumina"),  # platform case
        row("R8", "2026-02-08", "in/a/R8-sequencing-info.csv", 1, inst=""),  # NULL reference passes
    ]
    return spark.createDataFrame(rows, INFO_SCHEMA)


def _metrics(spark):
    f = "in/a/R1-sequencing-metrics.csv"
    rows = [
        ("R1", "2026-02-01", "Y", "97.5", f, 1, TS),
        ("R1", "2026-02-01", "Y", "12", f, 2, TS),  # same key later in the file
        ("R8", "2026-02-08", "Y", "", f, 3, TS),  # blank value is NULL
        ("R8", "2026-02-08", "Z", "1", f, 4, TS),  # unknown metric
        ("R9", "2026-02-09", "Y", "1", f, 5, TS),  # run never stored
        ("R0", "2026-01-01", "Y", "3", f, 6, TS),  # stored metric key
        ("R1", "2026-02-01", "Y2", "97,5", f, 7, TS),  # not a number
        ("R1", "2026-02-01", "Y", "NaN", "in/x/R1-sequencing-metrics.csv", 1, TS),  # no info file there
    ]
    return spark.createDataFrame(rows, METRIC_SCHEMA)


def _status(df, key="source_file"):
    return {(r["source_file"], r["line_no"]): (r["status"], r["reason"]) for r in df.collect()}


def test_run_info_classification_order(spark, scratch):
    wh = _warehouse(spark, scratch)
    got = _status(ingest.info_result(ingest.load_run_info(wh, _info(spark))))
    assert got[("in/a/R1-sequencing-info.csv", 1)] == ("inserted", None)
    assert got[("in/b/R1-sequencing-info.csv", 1)] == ("duplicate", None)
    assert got[("in/a/R2-sequencing-info.csv", 1)] == ("rejected", "cast")
    assert got[("in/a/R3-sequencing-info.csv", 1)] == ("rejected", "cast")
    assert got[("in/a/R4-sequencing-info.csv", 1)] == ("rejected", "not_null")
    assert got[("in/a/R0-sequencing-info.csv", 1)] == ("duplicate", None)
    assert got[("in/a/R5-sequencing-info.csv", 1)] == ("rejected", "foreign_key")
    assert got[("in/a/R6-sequencing-info.csv", 1)] == ("rejected", "foreign_key")
    assert got[("in/a/R7-sequencing-info.csv", 1)] == ("rejected", "foreign_key")
    assert got[("in/a/R8-sequencing-info.csv", 1)] == ("inserted", None)
    stored = {(r["run_id"], r["num_cycles"], r["num_samples"]) for r in wh.table("sequencing_run").collect()}
    assert ("R1", 200, 7) in stored and ("R0", 100, 4) in stored
    assert wh.table("sequencing_run").count() == 3
    assert wh.table("rejected_run_info").count() == 6


def test_folder_load_pairs_files_and_rerun_inserts_nothing(spark, scratch):
    wh = _warehouse(spark, scratch)
    info, metrics = _info(spark), _metrics(spark)
    first = ingest.load_run_folder(wh, info, metrics)
    got = {(r["table_name"], r["source_file"], r["line_no"]): (r["status"], r["reason"]) for r in first.collect()}
    f = "in/a/R1-sequencing-metrics.csv"
    assert got[("metrics", f, 1)] == ("inserted", None)
    assert got[("metrics", f, 2)] == ("duplicate", None)
    assert got[("metrics", f, 3)] == ("inserted", None)
    assert got[("metrics", f, 4)] == ("rejected", "foreign_key")
    assert got[("metrics", f, 5)] == ("rejected", "foreign_key")
    assert got[("metrics", f, 6)] == ("duplicate", None)
    assert got[("metrics", f, 7)] == ("rejected", "cast")
    assert got[("metrics", "in/x/R1-sequencing-metrics.csv", 1)] == ("skipped", None)
    stored = {(r["run_id"], r["metric_id"]): r["value_number"] for r in wh.table("sequencing_qc_metrics").collect()}
    assert stored == {("R0", "Y"): 50.0, ("R1", "Y"): 97.5, ("R8", "Y"): None}

    report = ingest.load_report(first).collect()
    for r in report:
        assert r["rows_read"] == r["inserted"] + r["duplicates"] + r["rejected"] + r["skipped"]

    runs_before = wh.table("sequencing_run").count()
    second = ingest.load_run_folder(wh, info, metrics)
    assert second.where(F.col("status") == "inserted").count() == 0
    assert wh.table("sequencing_run").count() == runs_before
    assert wh.table("sequencing_qc_metrics").count() == 3
    rejected_before = {k for k, v in got.items() if v[0] in ("rejected", "skipped")}
    rejected_after = {
        (r["table_name"], r["source_file"], r["line_no"])
        for r in second.where(F.col("status").isin("rejected", "skipped")).collect()
    }
    assert rejected_before == rejected_after


def test_insert_if_absent_keeps_stored_rows(spark, scratch):
    wh = _warehouse(spark, scratch)
    merged = ingest.insert_if_absent(wh, _info(spark))
    rows = {(r["run_id"], r["day_id"]): r for r in merged.collect()}
    assert rows[("R0", dt.date(2026, 1, 1))]["num_cycles"] == 100
    assert rows[("R1", dt.date(2026, 2, 1))]["num_cycles"] == 200
    # References are not checked here, only types and required columns.
    assert ("R5", dt.date(2026, 2, 5)) in rows and ("R6", dt.date(2019, 12, 31)) in rows
    assert ("R2", None) not in rows and not any(k[0] in ("R3", "R4") for k in rows)
    # The new rows are stored, and merging them again adds none.
    assert wh.table("sequencing_run").count() == len(rows)
    assert ingest.insert_if_absent(wh, _info(spark)).count() == len(rows)


@pytest.mark.parametrize("bad", [["not", "a", "dict"]])
def test_contract_must_be_a_mapping(spark, bad):
    from runqc.operators.validate import check_contract

    headers = spark.createDataFrame([("f.csv", ["run_id"])], "source_file string, header array<string>")
    with pytest.raises(ValueError):
        check_contract("sequencing_run", headers, bad)


def test_drop_folder_of_csv_files_loads_runs_then_metrics(spark, scratch):
    import os

    from runqc.plans.loading import load_drop_folder

    wh = _warehouse(spark, f"{scratch}/wh")
    drop = f"{scratch}/drop"
    os.makedirs(f"{drop}/d1", exist_ok=True)
    os.makedirs(f"{drop}/d2", exist_ok=True)
    header = ",".join(TABLES["sequencing_run"].columns)
    with open(f"{drop}/d1/R9-sequencing-info.csv", "w", encoding="utf-8") as fh:
        fh.write(header + "\nR9,/f/R9,P,2026-03-01,I1,ILLUMINA,C1,p1,p2,151,8\n")
    with open(f"{drop}/d1/R9-sequencing-metrics.csv", "w", encoding="utf-8") as fh:
        fh.write("run_id,day_id,metric_id,value_number\nR9,2026-03-01,Y,101.5\nR9,2026-03-01,Y,99\n")
    with open(f"{drop}/d2/R9-sequencing-metrics.csv", "w", encoding="utf-8") as fh:
        fh.write("run_id,day_id,metric_id,value_number\nR9,2026-03-01,Y,1\n")
    outcome = load_drop_folder(wh, drop)
    got = sorted((r["table_name"], r["source_file"], r["line_no"], r["status"]) for r in outcome.collect())
    assert got == [
        ("info", "d1/R9-sequencing-info.csv", 1, "inserted"),
        ("metrics", "d1/R9-sequencing-metrics.csv", 1, "inserted"),
        ("metrics", "d1/R9-sequencing-metrics.csv", 2, "duplicate"),
        ("metrics", "d2/R9-sequencing-metrics.csv", 1, "skipped"),
    ]
    stored = wh.table("sequencing_qc_metrics").where(F.col("run_id") == "R9").collect()
    assert [(r["metric_id"], r["value_number"]) for r in stored] == [("Y", 101.5)]
    assert wh.table("sequencing_run").where(F.col("run_id") == "R9").first()["num_cycles"] == 151
    assert load_drop_folder(wh, drop).where(F.col("status") == "inserted").count() == 0


def test_drop_folder_without_info_files_skips_its_metrics(spark, scratch):
    import os

    from runqc.plans.loading import load_drop_folder

    wh = _warehouse(spark, f"{scratch}/wh")
    os.makedirs(f"{scratch}/drop")
    with open(f"{scratch}/drop/R9-sequencing-metrics.csv", "w", encoding="utf-8") as fh:
        fh.write("run_id,day_id,metric_id,value_number\nR9,2026-03-01,Y,1\n")
    outcome = load_drop_folder(wh, f"{scratch}/drop").collect()
    assert [(r["table_name"], r["line_no"], r["status"]) for r in outcome] == [("metrics", 1, "skipped")]


def test_info_file_without_rows_does_not_hide_its_metrics(spark, scratch):
    import os

    from runqc.plans.loading import load_drop_folder

    wh = _warehouse(spark, f"{scratch}/wh")
    os.makedirs(f"{scratch}/drop")
    with open(f"{scratch}/drop/R0-sequencing-info.csv", "w", encoding="utf-8") as fh:
        fh.write(",".join(TABLES["sequencing_run"].columns) + "\n")
    with open(f"{scratch}/drop/R0-sequencing-metrics.csv", "w", encoding="utf-8") as fh:
        fh.write("run_id,day_id,metric_id,value_number\nR0,2026-01-01,Y,1\n")
    outcome = load_drop_folder(wh, f"{scratch}/drop").collect()
    assert [(r["table_name"], r["line_no"], r["status"]) for r in outcome] == [("metrics", 1, "duplicate")]


def test_csv_load_needs_only_the_headers_of_its_contract(spark, scratch):
    import json

    from runqc.plans.loading import load_csv

    wh = _warehouse(spark, f"{scratch}/wh")
    path, contract = f"{scratch}/instruments.csv", f"{scratch}/contract.json"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("instrument_id,instrument_name,instrument_type\nI2,Seq two,t\n")
    with open(contract, "w", encoding="utf-8") as fh:
        json.dump({"instruments": ["instrument_id", "platform_id"]}, fh)
    with pytest.raises(ValueError, match="missing_headers"):
        load_csv(wh, "instruments", [path], contract)
    with pytest.raises(ValueError, match="table_not_in_contract"):
        load_csv(wh, "runs", [path], contract)
    assert [r["status"] for r in load_csv(wh, "instruments", [path]).collect()] == ["inserted"]
    assert {r["instrument_id"] for r in wh.table("instruments").collect()} == {"I1", "I2"}
