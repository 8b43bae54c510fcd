"""Activity summaries: how much was sequenced by year, month, platform, protocol and instrument.

All run totals count over runs joined to their instruments (a run with no
known instrument drops out).  Totals count distinct run ids; breakdowns count
(run, day) rows, so the two need not add up.  The all-year and all-platform
rows come from one grouping-sets aggregate, partially aggregated before its
single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runqc.operators.views import runs_with_instruments
from runqc.warehouse import Warehouse

RUNS_WITH_INSTRUMENTS_SQL = """
SELECT r.run_id, r.day_id, r.run_description, r.instrument_id, r.platform_id,
       r.sequencing_chemistry_id, r.num_cycles, r.num_samples,
       i.instrument_name, i.instrument_model, i.instrument_type
FROM sequencing_run r JOIN instruments i USING (instrument_id)
"""

PLATFORMS_SQL = "SELECT DISTINCT platform_id FROM sequencing_run WHERE platform_id IS NOT NULL"

ACTIVITY_TOTALS_SQL = f"""
SELECT CAST(year(day_id) AS INT) AS year, platform_id, count(DISTINCT run_id) AS total_runs,
       CAST(coalesce(sum(num_samples), 0) AS BIGINT) AS total_samples,
       CAST(0 AS BIGINT) AS samples_analyzed
FROM ({RUNS_WITH_INSTRUMENTS_SQL})
GROUP BY CUBE (year(day_id), platform_id)
"""

RUNS_PER_PROTOCOL_SQL = f"""
SELECT CAST(year(day_id) AS INT) AS year, platform_id, run_description, count(*) AS runs
FROM ({RUNS_WITH_INSTRUMENTS_SQL}) WHERE run_description IS NOT NULL
GROUP BY GROUPING SETS ((year(day_id), platform_id, run_description), (platform_id, run_description),
                        (year(day_id), run_description), (run_description))
"""

RUNS_PER_INSTRUMENT_SQL = f"""
SELECT CAST(year(day_id) AS INT) AS year, platform_id, instrument_name, count(*) AS runs
FROM ({RUNS_WITH_INSTRUMENTS_SQL}) WHERE instrument_name IS NOT NULL
GROUP BY GROUPING SETS ((year(day_id), platform_id, instrument_name), (platform_id, instrument_name),
                        (year(day_id), instrument_name), (instrument_name))
"""

MONTHLY_ACTIVITY_SQL = f"""
SELECT CAST(date_trunc('month', day_id) AS DATE) AS month, platform_id,
       count(DISTINCT run_id) AS total_runs, count(*) AS run_rows,
       CAST(coalesce(sum(num_samples), 0) AS BIGINT) AS total_samples
FROM ({RUNS_WITH_INSTRUMENTS_SQL}) GROUP BY ALL
"""


def platforms(wh: Warehouse) -> DataFrame:
    """Distinct platforms that have stored runs, whatever their instrument or chemistry."""
    return (
        wh.table("sequencing_run")
        .select("platform_id")
        .where(F.col("platform_id").isNotNull())
        .distinct()
        .orderBy("platform_id")
    )


def _by_year(wh: Warehouse, runs: DataFrame | None) -> DataFrame:
    return runs_with_instruments(wh, runs).withColumn("year", F.year("day_id"))


def activity_totals(wh: Warehouse, runs: DataFrame | None = None) -> DataFrame:
    """Runs and samples per year and platform, with all-year and all-platform rows.

    ``samples_analyzed`` is reported as 0: no sample count is tied to runs.
    """
    return (
        _by_year(wh, runs)
        .cube("year", "platform_id")
        .agg(
            F.count_distinct("run_id").alias("total_runs"),
            F.coalesce(F.sum("num_samples"), F.lit(0)).cast("bigint").alias("total_samples"),
        )
        .withColumn("samples_analyzed", F.lit(0).cast("bigint"))
    )


def _breakdown(wh: Warehouse, by: str, runs: DataFrame | None) -> DataFrame:
    rows = _by_year(wh, runs).where(F.col(by).isNotNull())
    year, plat, key = F.col("year"), F.col("platform_id"), F.col(by)
    return rows.groupingSets(
        [[year, plat, key], [plat, key], [year, key], [key]], "year", "platform_id", by
    ).agg(F.count("*").alias("runs"))


def runs_per_protocol(wh: Warehouse, runs: DataFrame | None = None) -> DataFrame:
    """Run rows per protocol, per year and platform, with all-year and all-platform rows."""
    return _breakdown(wh, "run_description", runs)


def runs_per_instrument(wh: Warehouse, runs: DataFrame | None = None) -> DataFrame:
    """Run rows per instrument name, per year and platform, with all-year and all-platform rows.

    Instruments sharing a name are counted together.
    """
    return _breakdown(wh, "instrument_name", runs)


def monthly_activity(wh: Warehouse) -> DataFrame:
    """Distinct runs, run rows and samples per calendar month and platform."""
    return (
        runs_with_instruments(wh)
        .withColumn("month", F.trunc("day_id", "month"))
        .groupBy("month", "platform_id")
        .agg(
            F.count_distinct("run_id").alias("total_runs"),
            F.count("*").alias("run_rows"),
            F.coalesce(F.sum("num_samples"), F.lit(0)).cast("bigint").alias("total_samples"),
        )
    )
