"""Move the legacy wide QC rows into the stored runs and long metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runqc.operators.ingest import _flag_hits, append_rejected
from runqc.plans.warehouse_init import CALENDAR_END, CALENDAR_START, calendar_days
from runqc.session import checkpointed
from runqc.warehouse import Warehouse

KEY = ["run_id", "day_id"]

# Metric id that each measure of the legacy table is stored under.
LEGACY_METRICS = {"q30": "ILMN_Q30_PCT", "yield_gb": "RUN_YIELD_GB"}

# Rows that name an unknown instrument or chemistry, with the reason.
LEGACY_QUARANTINE = "rejected_legacy_runs"

# Outcome of the first migration, as DuckDB SQL.
LEGACY_MIGRATION_SQL = """
WITH judged AS (
  SELECT q.*, r.run_description,
         CASE WHEN (q.run_id, q.day_id) IN (SELECT (run_id, day_id) FROM sequencing_run) THEN 'duplicate'
              WHEN (q.instrument_id IS NOT NULL AND q.instrument_id NOT IN (SELECT instrument_id FROM instruments))
                OR (q.sequencing_chemistry_id IS NOT NULL
                    AND q.sequencing_chemistry_id NOT IN (SELECT sequencing_chemistry_id FROM sequencing_chemistry))
              THEN 'rejected' ELSE 'inserted' END AS status
  FROM sequencing_qc q LEFT JOIN runs r USING (run_id)
),
long AS (
  SELECT run_id, day_id, 'ILMN_Q30_PCT' AS metric_id, q30 AS value FROM judged WHERE status <> 'rejected'
  UNION ALL SELECT run_id, day_id, 'RUN_YIELD_GB', yield_gb FROM judged WHERE status <> 'rejected'
),
added AS (
  SELECT run_id, day_id, count(*) AS n FROM long ANTI JOIN sequencing_qc_metrics USING (run_id, day_id, metric_id)
  WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL
)
SELECT run_id, day_id, run_description, status, CAST(coalesce(n, 0) AS INT) AS metrics_added
FROM judged LEFT JOIN added USING (run_id, day_id)
"""


def _legacy_runs(wh: Warehouse) -> DataFrame:
    """The legacy rows as run rows with their measures; of a repeated key, the least row."""
    legacy = wh.table("sequencing_qc")
    rest = [c for c in legacy.columns if c not in KEY]
    unique = legacy.groupBy(*KEY).agg(F.min(F.struct(*rest)).alias("row")).select(*KEY, "row.*")
    register = wh.table("runs").groupBy("run_id").agg(F.min("run_description").alias("run_description"))
    return unique.join(register, "run_id", "left").withColumns(
        {"platform_id": F.lit("ILLUMINA"), "run_folder": F.concat(F.lit("legacy/"), "run_id")}
    )


def _judged(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """The rows with ``status`` and ``reason``: stored keys first, then unknown references."""
    rows = _flag_hits(rows, wh.table("sequencing_run"), KEY, "_stored")
    reasons = [F.when(F.col(c).isNull(), F.lit(f"{c} missing")) for c in KEY]
    for table, column in (("instruments", "instrument_id"), ("sequencing_chemistry", "sequencing_chemistry_id")):
        known = wh.dim_distinct(table, F.col(column).alias(f"_{column}"))
        rows = rows.join(known, F.col(column) == F.col(f"_{column}"), "left")
        unknown = F.col(column).isNotNull() & F.col(f"_{column}").isNull()
        reasons.append(F.when(unknown, F.lit(f"{column} unknown")))
    reason = F.when(~F.col("_stored"), F.coalesce(*reasons))
    status = F.when(F.col("_stored"), "duplicate").when(F.col("reason").isNotNull(), "rejected").otherwise("inserted")
    rows = rows.withColumn("reason", reason).withColumn("status", status)
    return rows.drop("_stored", "_instrument_id", "_sequencing_chemistry_id")


def _extend_calendar(wh: Warehouse, rows: DataFrame) -> None:
    """Add the days from the first to the last row's that the calendar lacks."""
    first, last = rows.agg(F.min("day_id"), F.max("day_id")).first()
    days = calendar_days(wh.spark, min(first or CALENDAR_START, CALENDAR_START), max(last or CALENDAR_END, CALENDAR_END))
    if not wh.exists("day"):
        wh.create("day", days)
        return
    missing = days.join(wh.table("day").select("day_id"), "day_id", "left_anti")
    if not missing.isEmpty():
        wh.append("day", checkpointed(missing, "legacy-days"))


def migrate_legacy_runs(wh: Warehouse) -> DataFrame:
    """Store the legacy runs and their measures, so that every report covers the earlier years.

    A stored run or metric value is never changed.  Runs are written before
    metrics, and each is checked against what is stored: a second run adds
    nothing, and a run after an interrupted one adds what that one left out.
    Rows that name an unknown instrument or chemistry go to
    ``rejected_legacy_runs`` with the reason.

    Returns one row per legacy run and day: run_id, day_id, run_description,
    status (inserted, duplicate or rejected) and metrics_added.
    """
    judged = checkpointed(_judged(wh, _legacy_runs(wh)), "legacy-runs")
    accepted = judged.where("status <> 'rejected'")
    measures = F.explode(F.array(*[
        F.struct(F.lit(metric).alias("metric_id"), F.nanvl(column, F.lit(None)).alias("value_number"))
        for column, metric in LEGACY_METRICS.items()
    ]))
    values = accepted.select(*KEY, measures.alias("m")).select(*KEY, "m.*").where("value_number IS NOT NULL")
    flagged = _flag_hits(values, wh.table("sequencing_qc_metrics"), [*KEY, "metric_id"], "_stored")
    new_values = checkpointed(flagged.where("NOT _stored").drop("_stored"), "legacy-metrics")

    _extend_calendar(wh, accepted)
    wh.append("sequencing_run", judged.where("status = 'inserted'"))
    wh.append("sequencing_qc_metrics", new_values)
    append_rejected(wh, LEGACY_QUARANTINE, judged.where("status = 'rejected'").drop("status"))

    added = new_values.groupBy(*KEY).agg(F.count("*").cast("int").alias("metrics_added"))
    return judged.join(added, KEY, "left").select(
        *KEY, "run_description", "status", F.coalesce("metrics_added", F.lit(0)).alias("metrics_added")
    )
