"""Loading CSV files into any table through its contract and spec.

File contents are made up for the test.
"""

import datetime as dt
import os

import pytest

from runqc.plans.loading import load_csv
from runqc.schema import TABLES
from runqc.warehouse import Warehouse


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_extraction_rows_load_once(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create("extraction_qc", spark.createDataFrame(
        [("S0", dt.date(2026, 1, 1), 5.0, 1.8, 2.0)], TABLES["extraction_qc"].schema))
    f1 = f"{scratch}/drop/a.csv"
    _write(f1, "sample_id,day_id,concentration,a260_a280_ratio,a260_a230_ratio,extra\n"
               "S1,2026-02-01,12.5,1.9,2.1,x\n"
               "S1,2026-02-01,99,1.9,2.1,y\n"
               "S0,2026-01-01,7,1,1,z\n"
               "S2,2026-02-30,1,1,1,z\n"
               ",2026-02-02,1,1,1,z\n"
               "S3,2026-02-03,,,,\n")
    out = {(r["line_no"]): (r["status"], r["reason"]) for r in load_csv(wh, "extraction_qc", [f1], root=f"{scratch}/drop").collect()}
    assert out == {1: ("inserted", None), 2: ("duplicate", None), 3: ("duplicate", None),
                   4: ("rejected", "cast"), 5: ("rejected", "not_null"), 6: ("inserted", None)}
    stored = {(r["sample_id"], r["concentration"]) for r in wh.table("extraction_qc").collect()}
    assert stored == {("S0", 5.0), ("S1", 12.5), ("S3", None)}
    again = load_csv(wh, "extraction_qc", [f1], root=f"{scratch}/drop")
    assert again.where("status = 'inserted'").count() == 0
    with pytest.raises(ValueError, match="extra_headers"):
        load_csv(wh, "extraction_qc", [f1], strict=True)


def test_missing_file_or_header_refuses_the_load(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    f1 = f"{scratch}/drop/b.csv"
    _write(f1, "sample_id\nS1\n")
    with pytest.raises(ValueError, match="missing_headers"):
        load_csv(wh, "extraction_qc", [f1])
    with pytest.raises(ValueError, match="missing_file"):
        load_csv(wh, "extraction_qc", [f"{scratch}/drop/none.csv"])
    assert not wh.exists("extraction_qc")
