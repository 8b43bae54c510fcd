"""CSV files of several tables, corrected files and retried rejects.  All rows are made up for the test."""

import datetime as dt
import json

import pytest

from runqc.operators import ingest
from runqc.plans.loading import load_csv, load_table_files
from runqc.schema import LOAD_CONTRACT, TABLES
from runqc.warehouse import Warehouse

TS = dt.datetime(2026, 9, 1, 12)
LANDED = "source_file string, line_no int, landed_at timestamp"


@pytest.fixture()
def wh(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/warehouse")
    rows = {
        "instruments": [("I1", "Seq one", "M1", "t", "ILLUMINA")],
        "extraction_qc": [("S1", dt.date(2026, 1, 1), 5.0, None, None)],
        "sequencing_chemistry": [],
        "qc_metric_definitions": [],
        "sequencing_run": [],
        "sequencing_qc_metrics": [],
    }
    for name, stored in rows.items():
        wh.create(name, spark.createDataFrame(stored, TABLES[name].schema))
    return wh


def _files(spark, files):
    return spark.createDataFrame([(f"in/{name}.csv", table, text) for name, table, text in files], "source_file string, target_table string, content string")


def test_files_of_several_tables_are_judged_and_loaded_one_by_one(spark, scratch, wh):
    head = "sample_id,day_id,concentration,a260_a280_ratio,a260_a230_ratio"
    files = _files(
        spark,
        [
            ("b", "extraction_qc", f"{head}\nS2,2026-02-01,1,2,3\nS1,2026-01-01,9,9,9\n"),
            # Other column order, a remark with a line break, a mark in front, a blank and a short line.
            ("a", "extraction_qc", '﻿remark,day_id,sample_id,concentration,a260_a280_ratio,a260_a230_ratio\r\n"x ""y"",\nz",2026-02-01,S2,7,,\r\n\r\n,2026-02-02,S3'),
            ("c", "extraction_qc", f"{head}\nS4,2026-02-30,1,2,3\n,2026-02-01,1,2,3\nS5,2026-02-01,1d,2,3"),
            ("d", "extraction_qc", head.upper() + "\nS6,2026-02-01,1,2,3"),
            ("e", "plates", "plate\n1"),
            ("f", "extraction_qc", ""),
            ("g", "extraction_qc", head),
            ("h", "instruments", "instrument_id,instrument_name,instrument_type,platform_id\nI2,two,t,illumina\nI3,three,t,\nI1,x,t,"),
        ],
    )
    contract = f"{scratch}/contract.json"
    with open(contract, "w", encoding="utf-8") as file:
        json.dump({name: LOAD_CONTRACT[name] for name in ("extraction_qc", "instruments")}, file)

    def load():
        return {r.source_file[3]: tuple(r)[2:] for r in load_table_files(wh, files, contract).select(*columns).collect()}

    columns = ["source_file", "target_table", "verdict", "rows_read", "inserted", "duplicate", "rejected"]
    first = load()
    assert first == {
        "a": ("loaded", 2, 2, 0, 0),
        "b": ("loaded", 2, 0, 2, 0),
        "c": ("loaded", 3, 0, 0, 3),
        "d": ("missing_header", 0, 0, 0, 0),
        "e": ("no_contract", 0, 0, 0, 0),
        "f": ("missing_header", 0, 0, 0, 0),
        "g": ("loaded", 0, 0, 0, 0),
        "h": ("loaded", 3, 1, 1, 1),
    }
    stored = {r.sample_id: r.concentration for r in wh.table("extraction_qc").collect()}
    assert stored == {"S1": 5.0, "S2": 7.0, "S3": None}
    rejected = {(r.source_file, r.line_no, r.reason) for r in wh.table("rejected_extraction_qc").collect()}
    assert rejected == {("in/c.csv", 1, "cast"), ("in/c.csv", 2, "not_null"), ("in/c.csv", 3, "cast")}
    assert all(inserted == 0 for _, _, inserted, _, _ in load().values())
    assert wh.table("rejected_extraction_qc").count() == 3


def test_protocols_load_with_the_default_contract(scratch, wh):
    path = f"{scratch}/protocols.csv"
    with open(path, "w", encoding="utf-8") as file:
        file.write("protocol_id,protocol_name,protocol_type,description\nP1,Exome,dna,\n")
    assert [r.status for r in load_csv(wh, "protocols", [path]).collect()] == ["inserted"]


def _info(spark, *rows):
    text = "".join(f"{c} string, " for c in ingest.RUN_TEXT)
    filled = [(run, "/f", "P", day, inst, platform, "", "", "", "1", "1", f"in/{run}-sequencing-info.csv", 1, TS) for run, day, inst, platform in rows]
    return spark.createDataFrame(filled, text + LANDED)


def test_rejects_of_a_corrected_file_are_stored_once(spark, wh):
    for day, inst in (("2026-02-30", "I9"), ("2026-02-03", "I9"), ("2026-02-03", "I9")):
        ingest.load_run_info(wh, _info(spark, ("R1", day, inst, "ILLUMINA")))
    assert sorted(r.reason for r in wh.table(ingest.INFO_QUARANTINE).collect()) == ["cast", "foreign_key"]


def test_retry_loads_what_was_registered_and_keeps_the_rest(spark, wh):
    info = _info(spark, ("R1", "2026-02-01", "I9", "ILLUMINA"), ("R2", "2026-02-30", "I1", "ILLUMINA"), ("R3", "2026-02-01", "I9", "other"))
    metrics = spark.createDataFrame(
        [(run, "2026-02-01", "Y", value, f"in/{run}-sequencing-metrics.csv", line, TS) for run, value, line in [("R1", "5", 1), ("R1", "6", 2), ("R3", "5", 1)]],
        "".join(f"{c} string, " for c in ingest.METRIC_TEXT) + LANDED,
    )
    ingest.load_run_folder(wh, info, metrics)
    assert wh.table("sequencing_run").count() == 0
    wh.append("instruments", spark.createDataFrame([("I9", "Seq nine", None, None, None)], TABLES["instruments"].schema))
    wh.append("qc_metric_definitions", spark.createDataFrame([("Y", "Y", "run", None, "number", None, None)], TABLES["qc_metric_definitions"].schema))

    def retry():
        return {(r.table_name, r.source_file[3:5], r.line_no): (r.status, r.reason) for r in ingest.retry_rejected(wh).collect()}

    still = {("info", "R2", 1): ("rejected", "cast"), ("info", "R3", 1): ("rejected", "foreign_key"), ("metrics", "R3", 1): ("rejected", "foreign_key")}
    assert retry() == still | {("info", "R1", 1): ("inserted", None), ("metrics", "R1", 1): ("inserted", None), ("metrics", "R1", 2): ("duplicate", None)}
    assert [tuple(r) for r in wh.table("sequencing_qc_metrics").collect()] == [("R1", dt.date(2026, 2, 1), "Y", 5.0)]
    assert ingest.quarantine(wh).count() == 3
    assert retry() == still
    # Later loads add to what the retry left.
    ingest.load_run_info(wh, _info(spark, ("R4", "x", "I1", "ILLUMINA")))
    assert ingest.quarantine(wh).count() == 4
