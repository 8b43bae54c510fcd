"""Rows that a join would drop are passed over before it; no row that it needs is lost."""

import datetime as dt

from pyspark.sql import functions as F

from runqc.operators import ingest
from runqc.schema import TABLES
from runqc.warehouse import Warehouse


def _runs(spark, first, last):
    return spark.range(first, last).select(F.format_string("R%s", "id").alias("run_id"), F.lit(dt.date(2026, 1, 2)).alias("day_id"))


def test_a_large_landing_does_not_shuffle_the_stored_keys_that_it_lacks(spark, monkeypatch):
    monkeypatch.setattr(ingest, "broadcast_if_small", lambda df: df)
    flagged = ingest._flag_hits(_runs(spark, 900, 1100), _runs(spark, 0, 1000), ["run_id", "day_id"], "stored")
    assert flagged.where("stored").count() == 100 and flagged.count() == 200
    assert "is_set" in flagged._jdf.queryExecution().optimizedPlan().toString()


def test_a_large_landing_is_shuffled_once_for_its_stored_and_repeated_keys(spark, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "broadcast_if_small", lambda df: df)
    wh = Warehouse(spark, scratch)
    day = F.lit(dt.date(2026, 1, 2))
    runs = {"run_folder": F.lit("f"), "platform_id": F.lit("ILLUMINA")}
    empty = {c: F.lit(None) for c in TABLES["sequencing_run"].columns if c not in ("run_id", "day_id", *runs)}
    wh.create("sequencing_run", _runs(spark, 0, 90).withColumns(runs | empty))
    wh.create("sequencing_qc_metrics", _runs(spark, 0, 10).withColumns({"metric_id": F.lit("M"), "value_number": F.lit(1.0)}))
    definition = {c: F.lit("x") for c in TABLES["qc_metric_definitions"].columns}
    wh.create("qc_metric_definitions", spark.range(1).select(*[v.alias(c) for c, v in (definition | {"metric_id": F.lit("M")}).items()]))
    # Made-up rows: each key lands in two files.
    landed = spark.range(200).select(
        F.format_string("R%s", F.col("id") % 100).alias("run_id"), day.cast("string").alias("day_id"), F.lit("M").alias("metric_id"),
        F.lit("2").alias("value_number"), F.format_string("f%s", (F.col("id") / 100).cast("int")).alias("source_file"),
        F.col("id").cast("int").alias("line_no"), F.current_timestamp().alias("landed_at"),
    )
    classified = ingest.classify_run_metrics(wh, landed)
    counts = {(r.status, r.reason): r["count"] for r in classified.groupBy("status", "reason").count().collect()}
    assert counts == {("inserted", None): 80, ("duplicate", None): 100, ("rejected", "foreign_key"): 20}
    assert classified._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 5
