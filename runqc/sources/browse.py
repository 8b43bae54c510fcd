"""Browsing tables, newest rows, and user SQL over the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runqc.operators.views import metrics_with_definitions
from runqc.schema import BROWSABLE_TABLES, TABLES
from runqc.warehouse import Warehouse

# Tables with a day column that can be listed newest first, and their tie-breakers.
DATED_TABLES = {
    "day": ("day_id",),
    "extraction_qc": ("sample_id",),
    "library_qc": ("sample_id", "library_id"),
    "sequencing_run": ("run_id",),
}

BROWSE_EXTRACTION_QC_SQL = "SELECT * FROM extraction_qc"

LATEST_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY day_id DESC, run_id) AS INT) AS rank,
       run_id, day_id, run_description, instrument_id, platform_id, num_samples
FROM sequencing_run ORDER BY day_id DESC, run_id LIMIT 100
"""

RECENT_METRICS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY day_id DESC, run_id, metric_id) AS INT) AS rank,
       m.run_id, m.day_id, m.metric_id, m.value_number, d.metric_name, d.unit,
       d.platform_id AS metric_platform_id
FROM sequencing_qc_metrics m LEFT JOIN qc_metric_definitions d USING (metric_id)
ORDER BY day_id DESC, run_id, metric_id LIMIT 200
"""


RECENT_METRIC_SERIES_SQL = f"""
WITH recent AS (SELECT *, coalesce(metric_name, metric_id) AS metric_label FROM ({RECENT_METRICS_SQL})),
pick AS (SELECT metric_label FROM recent GROUP BY metric_label ORDER BY count(*) DESC, metric_label LIMIT 1)
SELECT rank, day_id, metric_label, value_number AS value FROM recent
WHERE metric_label = (SELECT metric_label FROM pick)
  AND value_number IS NOT NULL AND NOT isnan(value_number)
"""


def browse_table(
    wh: Warehouse,
    table: str,
    order_by: tuple[str, str] | str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """One allow-listed table as stored, optionally ordered and limited.

    ``order_by`` is a column of the table, or ``(column, 'asc'|'desc')``; any
    other value, or a table outside the allow-list, raises ``ValueError``.
    ``limit`` of 0 or None means no limit.
    """
    if table not in BROWSABLE_TABLES:
        raise ValueError(f"table {table!r} cannot be browsed")
    df = wh.table(table)
    if order_by is not None:
        col, direction = (order_by, "asc") if isinstance(order_by, str) else order_by
        if col not in TABLES[table].columns or direction not in ("asc", "desc"):
            raise ValueError(f"cannot order {table} by {order_by!r}")
        df = df.orderBy(F.col(col).asc_nulls_last() if direction == "asc" else F.col(col).desc_nulls_first())
    if limit:
        df = df.limit(int(limit))
    return df


def latest_rows(wh: Warehouse, table: str = "sequencing_run", limit: int = 100) -> DataFrame:
    """The newest rows of a dated table, ties broken by its key, ranked from 1.

    Planned as a distributed top-k: each task keeps its best ``limit`` rows.
    """
    if table not in DATED_TABLES:
        raise ValueError(f"table {table!r} has no newest rows")
    order = [F.col("day_id").desc(), *[F.col(c).asc() for c in DATED_TABLES[table] if c != "day_id"]]
    top = wh.table(table).orderBy(*order).limit(int(limit))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *top.columns)


def recent_metrics(wh: Warehouse, limit: int = 200) -> DataFrame:
    """The newest stored metric rows with their definitions; ``limit`` 0 gives no rows."""
    order = [F.col("day_id").desc(), F.col("run_id").asc(), F.col("metric_id").asc()]
    newest = wh.table("sequencing_qc_metrics").orderBy(*order).limit(int(limit))
    top = metrics_with_definitions(wh, newest)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *top.columns)


def recent_metric_series(wh: Warehouse, label: str | None = None, limit: int = 200) -> DataFrame:
    """Non-missing (day, value) points of one metric within the newest ``limit`` metric rows.

    The label is the metric name, else its id (no display map).  With no
    ``label``, the most frequent one among those rows is used (ties: lowest).
    """
    recent = recent_metrics(wh, limit).withColumn("metric_label", F.coalesce("metric_name", "metric_id"))
    if label is None:
        pick = (
            recent.groupBy("metric_label")
            .agg(F.count("*").alias("_n"))
            .orderBy(F.col("_n").desc(), F.col("metric_label"))
            .limit(1)
            .select("metric_label")
        )
    else:
        pick = recent.sparkSession.createDataFrame([(label,)], "metric_label string")
    return (
        recent.join(F.broadcast(pick), "metric_label", "left_semi")
        .where(F.col("value_number").isNotNull() & ~F.isnan("value_number"))
        .select("rank", "day_id", "metric_label", F.col("value_number").alias("value"))
    )


def run_sql(wh: Warehouse, sql: str, tables: list[str] | None = None, **params) -> DataFrame:
    """Run SQL text with named parameters (``:name``) over the warehouse tables.

    Each table is exposed as a temporary view under its own name; parameter
    values are bound by Spark, never pasted into the text.
    """
    spark = wh.spark
    for name in tables or [t for t in TABLES if wh.exists(t)]:
        wh.table(name).createOrReplaceTempView(name)
    return spark.sql(sql, args=params or None)
