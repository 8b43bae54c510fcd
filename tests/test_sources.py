"""CSV scans bound by each file's header, exports, snapshots and browsing.

File contents here are made up for the test.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from runqc.sources import browse
from runqc.warehouse import Warehouse


def _write(path, text, bom=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        if bom:
            fh.write("\ufeff")
        fh.write(text)


def test_a_replaced_table_has_only_the_new_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    for rows in ([(1,)], [(2,), (3,)]):
        wh.replace("notes", spark.createDataFrame(rows, "n int"))
    # A replacement that was interrupted has no mark of success.
    spark.createDataFrame([(9,)], "n int").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/notes.v3.parquet")
    assert sorted(r.n for r in wh.table("notes").collect()) == [2, 3]
    wh.replace("notes", wh.table("notes").where("n > 2"))
    wh.append("notes", spark.createDataFrame([(7,)], "n int"))
    assert sorted(r.n for r in wh.table("notes").collect()) == [3, 7]


def test_browse_refuses_unknown_tables_and_orders(spark, small):
    wh = Warehouse(spark, small)
    with pytest.raises(ValueError):
        browse.browse_table(wh, "landed_run_info")
    with pytest.raises(ValueError):
        browse.browse_table(wh, "extraction_qc", ("concentration; drop", "asc"))
    top = browse.browse_table(wh, "extraction_qc", ("concentration", "desc"), 5).collect()
    assert len(top) == 5
    assert browse.recent_metrics(wh, 0).count() == 0


def test_run_sql_binds_parameters(spark, small):
    wh = Warehouse(spark, small)
    got = browse.run_sql(
        wh,
        "SELECT count(*) AS n FROM sequencing_run WHERE platform_id = :p",
        ["sequencing_run"],
        p="ILLUMINA",
    ).first()["n"]
    assert got == wh.table("sequencing_run").where(F.col("platform_id") == "ILLUMINA").count()


def test_appended_and_replaced_tables_are_stored_compactly(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.create("notes", spark.createDataFrame([("a", 1)], "k string, v int"))
    created = wh.table("notes").inputFiles()
    wh.replace("notes", wh.table("notes"))
    assert created and all(".zstd." in path for path in created + wh.table("notes").inputFiles())
