"""Creating the warehouse: missing tables, seed rows and the day dimension."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runqc.operators.validate import in_calendar
from runqc.schema import (
    CALENDAR_END,
    CALENDAR_START,
    SEED_METADATA,
    SEED_METRICS,
    SEED_PLATFORMS,
    TABLES,
)
from runqc.warehouse import Warehouse

log = logging.getLogger(__name__)

CALENDAR_DAYS_SQL = """
SELECT CAST(d AS DATE) AS day_id, CAST(NULL AS VARCHAR) AS operator
FROM range(DATE '2020-01-01', DATE '2051-01-01', INTERVAL 1 DAY) t(d)
"""


def calendar_days(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per date from ``start`` to ``end``, both included; ``operator`` is NULL."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("day_id"),
        F.lit(None).cast("string").alias("operator"),
    )


def runs_outside_calendar(wh: Warehouse) -> DataFrame:
    """One row: the number of stored runs dated outside the calendar span."""
    return wh.table("sequencing_run").agg(
        F.count_if(~in_calendar(F.col("day_id"))).alias("runs_outside_calendar")
    )


def seed_rows(spark: SparkSession, table: str) -> DataFrame:
    """The seed rows of a table (empty for tables without seeds)."""
    schema = TABLES[table].schema
    if table == "sequencing_platforms":
        return spark.createDataFrame(SEED_PLATFORMS, schema)
    if table == "schema_metadata":
        return spark.createDataFrame(SEED_METADATA, schema)
    if table == "day":
        return calendar_days(spark)
    if table == "qc_metric_definitions":
        rows = [(mid, name, "run", unit, "number", plat, desc) for mid, name, plat, unit, desc in SEED_METRICS]
        return spark.createDataFrame(rows, schema)
    return spark.createDataFrame([], schema)


def init_warehouse(wh: Warehouse) -> DataFrame:
    """Create every missing table with its seeds; add missing seed metric definitions.

    Existing rows are never changed; a seed is added only where its key is
    absent, so running this twice changes nothing.  Returns the row count of
    every warehouse table afterwards.
    """
    spark = wh.spark
    for name in TABLES:
        if not wh.exists(name):
            wh.create(name, seed_rows(spark, name))
        elif name == "qc_metric_definitions":
            seeds = seed_rows(spark, name)
            missing = seeds.join(wh.table(name).select("metric_id"), "metric_id", "left_anti")
            if missing.limit(1).count():
                wh.append(name, missing)
    counts = None
    for name in TABLES:
        c = wh.table(name).agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts
