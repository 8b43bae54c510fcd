"""No row or file is lost without an error, and repeated loads add nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from runqc import Warehouse
from runqc.operators import ingest, metrics, quality
from runqc.schema import TABLES

DAY = dt.date(2024, 1, 1)


def store(spark, folder, name, rows):
    """Write made-up rows, given by column name, as a table."""
    columns = TABLES[name].columns
    data = [tuple(row.get(c) for c in columns) for row in rows]
    spark.createDataFrame(data, TABLES[name].schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def value(run, metric, number):
    return {"run_id": run, "day_id": DAY, "metric_id": metric, "value_number": number}


def definition(metric, platform=None):
    return {"metric_id": metric, "metric_name": metric, "scope": "run", "value_type": "number", "platform_id": platform}


def test_a_rewritten_table_gives_fresh_metrics(spark, scratch):
    store(spark, scratch, "qc_metric_definitions", [definition("m1"), definition("m2")])
    store(spark, scratch, "sequencing_qc_metrics", [value("a", "m1", 1.0)])
    assert metrics.pivot_metrics(Warehouse(spark, scratch).pinned()).count() == 1
    store(spark, scratch, "sequencing_qc_metrics", [value("a", "m1", 1.0), value("b", "m2", 2.0)])
    assert metrics.pivot_metrics(Warehouse(spark, scratch).pinned()).count() == 2


def test_equal_values_end_the_clipping(spark, scratch):
    runs = [f"r{i}" for i in range(23)]
    store(spark, scratch, "qc_metric_definitions", [definition("m1")])
    store(spark, scratch, "sequencing_qc_metrics", [value(r, "m1", 0.1) for r in runs])
    run = {"run_folder": "f", "day_id": DAY, "platform_id": "P", "sequencing_chemistry_id": "c"}
    store(spark, scratch, "sequencing_run", [{"run_id": r, **run} for r in runs])
    (limits,) = quality.sigma_clipped_control_limits(Warehouse(spark, scratch).pinned()).collect()
    assert limits.kept == 23 and limits.iterations <= 2


def test_a_second_load_leaves_the_quarantine_alone(spark, scratch, small):
    wh = Warehouse(spark, scratch, base=small)
    landed = wh.table("landed_run_info")
    ingest.load_run_info(wh, landed)
    first = wh.table(ingest.INFO_QUARANTINE).count()
    second = ingest.load_run_info(wh, landed)
    assert first > 0 and wh.table(ingest.INFO_QUARANTINE).count() == first
    assert second.where(F.col("status") == "inserted").count() == 0
