"""Structured Streaming over landed rows.

Landed info and metrics rows arrive as files.  Each stream here keeps Spark's
own progress record (the checkpoint location) and writes every micro-batch
idempotently under its batch id, so a restart after a failure re-runs a batch
without counting or inserting anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runqc.functions import blank_to_null, numeric_value, parse_date, parse_double
from runqc.operators.quality import utc_date
from runqc.session import checkpointed
from runqc.warehouse import Warehouse, broadcast_if_small

INFO_KIND, METRICS_KIND = "info", "metrics"


LANDING_COUNTS_SQL = """
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_day, 'info' AS kind, count(*) AS rows,
       count(DISTINCT source_file) AS files, count(DISTINCT nullif(run_id, '')) AS runs
FROM landed_run_info GROUP BY 1
UNION ALL
SELECT CAST(timezone('UTC', landed_at) AS DATE), 'metrics', count(*), count(DISTINCT source_file),
       count(DISTINCT nullif(run_id, ''))
FROM landed_run_metrics GROUP BY 1
"""


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch under its id; a replayed batch replaces its own output."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def run_until_caught_up(query) -> None:
    """Process everything available to a started stream, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


# -- landing counts ---------------------------------------------------------------------
def landing_ledger_rows(batch: DataFrame, kind: str) -> DataFrame:
    """Per micro-batch partial counts: rows per (landing day, file, run id)."""
    return batch.groupBy(
        utc_date("landed_at").alias("landing_day"),
        F.lit(kind).alias("kind"),
        "source_file",
        blank_to_null("run_id").alias("run_id"),
    ).agg(F.count("*").alias("rows"))


def start_landing_counts(stream: DataFrame, kind: str, ledger: str, checkpoint: str, trigger: dict | None = None):
    """Start a stream that appends per-batch partial counts of ``kind`` rows to ``ledger``."""
    writer = (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: _write_batch(landing_ledger_rows(df, kind), f"{ledger}/kind={kind}", batch_id)
        )
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def landing_counts(spark: SparkSession, ledger: str) -> DataFrame:
    """Running counts per (landing day, kind): rows, distinct files, distinct non-blank run ids.

    Distinct counts are taken over the ledger of per-batch partial counts, so
    a row counted in two batches is impossible and a file seen in two batches
    is still one file.
    """
    parts = spark.read.parquet(ledger)
    return parts.groupBy("landing_day", "kind").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct("run_id").alias("runs"),
    )


# -- metric alerts -------------------------------------------------------------------------
def metric_limits(wh: Warehouse, k: float = 3.0) -> DataFrame:
    """Per metric id: mean +- ``k`` sample standard deviations of stored values (2+ values).

    The limits are written once, so a stream that joins them does not read the
    stored values again in every micro-batch.
    """
    limits = (
        wh.table("sequencing_qc_metrics")
        .select("metric_id", numeric_value("value_number").alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("metric_id")
        .agg(F.count("v").alias("_n"), F.avg("v").alias("_m"), F.stddev_samp("v").alias("_s"))
        .where(F.col("_n") >= 2)
        .select(
            "metric_id",
            (F.col("_m") - F.lit(k) * F.col("_s")).alias("lower"),
            (F.col("_m") + F.lit(k) * F.col("_s")).alias("upper"),
        )
    )
    return checkpointed(limits, "metric-limits")


METRIC_ALERTS_SQL_TEMPLATE = """
WITH v AS (SELECT metric_id, value_number AS v FROM sequencing_qc_metrics
           WHERE value_number IS NOT NULL AND NOT isnan(value_number)),
lim AS (SELECT metric_id, avg(v) - 3 * stddev_samp(v) AS lower, avg(v) + 3 * stddev_samp(v) AS upper
        FROM v GROUP BY metric_id HAVING count(*) >= 2),
l AS (SELECT source_file, line_no, nullif(run_id, '') AS run_id, nullif(metric_id, '') AS metric_id,
             {double} AS value, landed_at
      FROM landed_run_metrics)
SELECT l.source_file, l.line_no, l.run_id, l.metric_id, l.value, lim.lower, lim.upper, l.landed_at
FROM l JOIN lim USING (metric_id)
WHERE l.value IS NOT NULL AND NOT isnan(l.value) AND (l.value < lim.lower OR l.value > lim.upper)
"""


def metric_alerts(stream: DataFrame, limits: DataFrame) -> DataFrame:
    """Landed metric rows whose parsed value lies strictly outside its metric's limits.

    A stream-static join against the (small) per-metric limits: stateless, so
    arrival order cannot change the result.
    """
    parsed = stream.select(
        "source_file",
        "line_no",
        blank_to_null("run_id").alias("run_id"),
        blank_to_null("metric_id").alias("metric_id"),
        parse_double(blank_to_null("value_number")).alias("value"),
        "landed_at",
    ).where(F.col("value").isNotNull() & ~F.isnan("value"))
    return parsed.join(broadcast_if_small(limits), "metric_id", "inner").where(
        (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    ).select("source_file", "line_no", "run_id", "metric_id", "value", "lower", "upper", "landed_at")


# -- runs per instrument and day, with a lateness limit ----------------------------------------
def daily_runs_with_watermark(stream: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Distinct run ids per instrument per run day from landed info rows, event time being the run day.

    The watermark is the latest run day seen minus ``lateness``.  A row
    arriving in a micro-batch after the watermark has passed its day is
    dropped, and a day's count is final once the watermark passes it, which
    bounds the state kept per instrument.
    """
    rows = stream.select(
        blank_to_null("instrument_id").alias("instrument_id"),
        blank_to_null("run_id").alias("run_id"),
        parse_date(blank_to_null("day_id")).cast("timestamp").alias("run_time"),
    ).where(F.col("run_time").isNotNull() & F.col("run_id").isNotNull())
    return (
        rows.withWatermark("run_time", lateness)
        .dropDuplicates(["run_time", "instrument_id", "run_id"])
        .groupBy("run_time", "instrument_id")
        .agg(F.count("*").alias("runs"))
        .select(F.to_date("run_time").alias("run_day"), "instrument_id", "runs")
    )
