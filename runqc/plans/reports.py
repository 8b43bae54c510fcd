"""The protocol, run and sequencer pages for everything they can show, written as tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runqc.operators import protocols, runs as run_reports, sequencers
from runqc.operators.density import kde
from runqc.operators.metrics import METRIC_PLATFORM_LOOKUP_SQL, METRIC_VALUES_SQL, metric_platform_lookup, metric_values
from runqc.warehouse import Warehouse

# Density curves of all cohorts and labels, as DuckDB SQL.
COHORT_CURVES_SQL = f"""
WITH c AS (SELECT * FROM ({run_reports.RUNS_WITH_CHEMISTRY_SQL}) JOIN (SELECT run_id, day_id, sequencing_chemistry_id FROM sequencing_run)
           USING (run_id, day_id)
           WHERE run_description IS NOT NULL AND instrument_model IS NOT NULL),
x AS (SELECT run_description, instrument_model, sequencing_chemistry_id, metric_label, value, platform_id
      FROM c JOIN ({METRIC_VALUES_SQL}) USING (run_id, day_id)),
plats AS (SELECT DISTINCT run_description, instrument_model, sequencing_chemistry_id, platform_id FROM c),
allowed AS (SELECT DISTINCT p.run_description, p.instrument_model, p.sequencing_chemistry_id, k.metric_label
            FROM plats p JOIN ({METRIC_PLATFORM_LOOKUP_SQL}) k ON k.platform_id IS NULL OR k.platform_id = p.platform_id),
s AS (SELECT run_description, instrument_model, sequencing_chemistry_id, metric_label, count(*) AS n, stddev_samp(value) AS sd,
             min(value) AS lo, max(value) AS hi, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM x JOIN allowed USING (run_description, instrument_model, sequencing_chemistry_id, metric_label)
      GROUP BY ALL HAVING count(*) >= 2),
b AS (SELECT *, 1.06 * (CASE WHEN least(sd, (q3 - q1) / 1.34) > 0 THEN least(sd, (q3 - q1) / 1.34)
                             WHEN sd <> 0 THEN sd WHEN q1 <> 0 THEN abs(q1) ELSE 1 END) * pow(n, -0.2) AS h FROM s),
g AS (SELECT *, CAST(i AS INT) AS grid_index, lo + i * (hi - lo) / 199 AS grid_value FROM b, range(0, 200) r(i))
SELECT run_description, instrument_model, sequencing_chemistry_id, metric_label, grid_index, grid_value,
       avg(exp(-0.5 * pow((grid_value - value) / h, 2))) / (any_value(h) * sqrt(2 * pi())) AS density, any_value(n) AS n
FROM g JOIN x USING (run_description, instrument_model, sequencing_chemistry_id, metric_label)
GROUP BY ALL
"""


def protocol_report_all(wh: Warehouse, out: str) -> DataFrame:
    """Write protocol totals, instrument shares and chemistry means under ``out``.

    The three reports read one snapshot of the tables (a pinned warehouse
    lists each table's files once), so they agree even while loads append;
    the runs are kept in memory (spilling to disk) across the three writes
    instead of being scanned three times.  Returns the chemistry means as
    written.
    """
    wh = wh.pinned()
    runs = wh.table("sequencing_run").persist(StorageLevel.MEMORY_AND_DISK)
    protocols.protocol_totals(wh, runs).write.parquet(f"{out}/protocol_totals.parquet")
    protocols.protocol_instrument_share(wh, runs).write.parquet(f"{out}/protocol_instrument_share.parquet")
    protocols.chemistry_metric_means(wh, runs).write.parquet(f"{out}/chemistry_metric_means.parquet")
    runs.unpersist()
    return wh.spark.read.parquet(f"{out}/chemistry_metric_means.parquet")


def run_report_all(wh: Warehouse, out: str) -> DataFrame:
    """Write details and metrics of every run, and the density curves of every cohort, under ``out``.

    A cohort's curve is the one to plot for any of its runs.  A label has a curve
    if the cohort has two values of it or more, and if its platform is one that the
    cohort's runs use or all share.  Returns the curves as written.
    """
    wh = wh.pinned()
    run_reports.run_detail(wh).write.parquet(f"{out}/run_details.parquet")
    run_reports.run_metric_table(wh).write.parquet(f"{out}/run_metrics.parquet")
    cohort = list(run_reports.COHORT_KEY)
    members = run_reports.chemistry_runs(wh).select("run_id", "day_id", *cohort, "platform_id").dropna(subset=cohort)
    labels = metric_platform_lookup(wh).withColumnRenamed("platform_id", "label_platform")
    applicable = members.select(*cohort, "platform_id").distinct().join(
        labels, F.expr("label_platform IS NULL OR label_platform = platform_id")
    )
    applicable = applicable.select(*cohort, "metric_label").distinct()
    values = members.join(metric_values(wh), ["run_id", "day_id"]).join(applicable, [*cohort, "metric_label"], "left_semi")
    curves = kde(values, [*cohort, "metric_label"]).drop("bandwidth")
    curves.write.parquet(f"{out}/cohort_curves.parquet")
    return wh.spark.read.parquet(f"{out}/cohort_curves.parquet")


def sequencer_report_all(wh: Warehouse, out: str) -> DataFrame:
    """Write the history rows per model and part-number pair, and every measure's series, under ``out``.

    Returns the series as written.
    """
    wh = wh.pinned()
    sequencers.chemistry_run_counts_all(wh).write.parquet(f"{out}/chemistry_run_counts.parquet")
    sequencers.sequencer_series(wh).write.parquet(f"{out}/sequencer_series.parquet")
    return wh.spark.read.parquet(f"{out}/sequencer_series.parquet")
