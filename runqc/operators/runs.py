"""Run drill-down: latest day of a run, its details and metrics, and its peers.

A run id may be stored on several days; it is always resolved to its latest
day among chemistry runs.  A run's *cohort* is every chemistry run with the
same protocol, chemistry model and chemistry id, over all dates, itself
included.  Every report is computed for all runs at once, keyed by run id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runqc.functions import round_metric
from runqc.operators.density import KDE_SQL_TEMPLATE, kde
from runqc.operators.metrics import METRIC_LABELS_SQL, METRIC_VALUES_SQL, labelled_metrics, metric_values
from runqc.operators.ranking import row_positions
from runqc.operators.views import runs_with_chemistry
from runqc.session import checkpointed
from runqc.warehouse import Warehouse

COHORT_KEY = ["run_description", "instrument_model", "sequencing_chemistry_id"]

CHEMISTRY_RUNS_SQL = """
SELECT r.run_id, r.day_id, r.run_description, r.platform_id, r.flowcell_part_number,
       r.reagent_kit_part_number, c.flowcell_name, c.reagent_kit_name, c.instrument_model,
       i.instrument_name, r.sequencing_chemistry_id, r.num_samples, r.num_cycles
FROM sequencing_run r
JOIN sequencing_chemistry c USING (sequencing_chemistry_id)
JOIN instruments i USING (instrument_id)
"""

LATEST_RUN_SQL = f"""
SELECT run_id, max(day_id) AS day_id, count(*) AS days_used
FROM ({CHEMISTRY_RUNS_SQL}) GROUP BY run_id
"""

RUN_INDEX_SQL = f"""
SELECT row_number() OVER (ORDER BY run_id DESC, day_id DESC) AS position, run_id, day_id
FROM (SELECT DISTINCT run_id, day_id FROM ({CHEMISTRY_RUNS_SQL}))
"""

RUN_DETAIL_SQL = f"""
SELECT c.run_id, c.day_id, c.run_description, c.instrument_name, c.instrument_model,
       c.flowcell_name, c.reagent_kit_name, c.num_samples, c.num_cycles
FROM ({CHEMISTRY_RUNS_SQL}) c JOIN ({LATEST_RUN_SQL}) l USING (run_id, day_id)
"""


RUNS_WITH_CHEMISTRY_SQL = f"""
SELECT run_id, day_id, run_description, platform_id, flowcell_part_number, reagent_kit_part_number,
       flowcell_name, reagent_kit_name, instrument_model, instrument_name
FROM ({CHEMISTRY_RUNS_SQL})
"""

RUN_METRIC_TABLE_SQL = f"""
WITH l AS ({LATEST_RUN_SQL})
SELECT m.run_id, m.day_id, m.metric_id,
       coalesce(d.metric_label, m.metric_id) AS metric_label,
       round_even(m.value_number * 100, 0) / 100 AS value, d.unit
FROM sequencing_qc_metrics m JOIN l USING (run_id, day_id)
LEFT JOIN ({METRIC_LABELS_SQL}) d USING (metric_id)
"""

# The chosen run: the smallest run id stored on two or more chemistry-run days.
_CHOSEN_SQL = f"""
SELECT c.* FROM ({CHEMISTRY_RUNS_SQL}) c
JOIN ({LATEST_RUN_SQL}) l USING (run_id, day_id)
WHERE c.run_id = (SELECT min(run_id) FROM ({LATEST_RUN_SQL}) WHERE days_used >= 2)
"""

PEER_COHORT_SQL = f"""
SELECT c.run_id, c.day_id FROM ({CHEMISTRY_RUNS_SQL}) c
JOIN ({_CHOSEN_SQL}) k USING (run_description, instrument_model, sequencing_chemistry_id)
"""

_OWN_SQL = f"""
SELECT v.metric_label, v.value AS own_value
FROM ({METRIC_VALUES_SQL}) v JOIN ({_CHOSEN_SQL}) k USING (run_id, day_id)
ORDER BY v.metric_label LIMIT 1
"""

RUN_VS_COHORT_SQL = f"""
WITH own AS ({_OWN_SQL}),
curve AS ({KDE_SQL_TEMPLATE.format(
    values_sql=f"SELECT v.value FROM ({METRIC_VALUES_SQL}) v JOIN ({PEER_COHORT_SQL}) c USING (run_id, day_id) "
    f"WHERE v.metric_label = (SELECT metric_label FROM ({_OWN_SQL}))",
    steps=200,
)})
SELECT own.metric_label, curve.grid_index, curve.grid_value, curve.density, own.own_value, curve.n
FROM curve, own
"""

COHORT_POSITION_ALL_RUNS_SQL = f"""
WITH members AS (
  SELECT c.run_id, c.day_id, c.run_description, c.instrument_model, c.sequencing_chemistry_id,
         v.metric_label, v.value
  FROM ({CHEMISTRY_RUNS_SQL}) c JOIN ({METRIC_VALUES_SQL}) v USING (run_id, day_id)
  WHERE c.run_description IS NOT NULL AND c.instrument_model IS NOT NULL
    AND c.sequencing_chemistry_id IS NOT NULL
),
own AS (SELECT m.* FROM members m JOIN ({LATEST_RUN_SQL}) l USING (run_id, day_id))
SELECT o.run_id, o.metric_label, o.value AS own_value, count(*) AS n,
       count(*) FILTER (WHERE m.value <= o.value) / count(*) AS at_or_below
FROM own o JOIN members m
  ON m.run_description = o.run_description AND m.instrument_model = o.instrument_model
 AND m.sequencing_chemistry_id = o.sequencing_chemistry_id AND m.metric_label = o.metric_label
GROUP BY o.run_id, o.day_id, o.metric_label, o.value
HAVING count(*) >= 2
"""


def chemistry_runs(wh: Warehouse) -> DataFrame:
    """Runs joined to chemistry and instrument (model is the chemistry's)."""
    return runs_with_chemistry(wh)


def latest_run(wh: Warehouse) -> DataFrame:
    """Every run id with its latest chemistry-run day and the number of its rows there."""
    return chemistry_runs(wh).groupBy("run_id").agg(
        F.max("day_id").alias("day_id"), F.count("*").alias("days_used")
    )


def run_index(wh: Warehouse) -> DataFrame:
    """Distinct (run, day) pairs numbered by run id then day, both descending.

    Ids compare as binary text, so ``R2`` precedes ``R10`` descending.  The
    numbering is a parallel sort, not a single-task window.
    """
    pairs = chemistry_runs(wh).select("run_id", "day_id").distinct()
    ranked = row_positions(pairs, [F.col("run_id").desc(), F.col("day_id").desc()])
    return ranked.select("position", "run_id", "day_id")


def latest_rows_of_runs(wh: Warehouse) -> DataFrame:
    """The chemistry-run row of every run id at its latest day (one per run id)."""
    cols = [c for c in chemistry_runs(wh).columns if c not in ("run_id", "day_id")]
    return (
        chemistry_runs(wh)
        .groupBy("run_id")
        .agg(F.max_by(F.struct("day_id", *cols), "day_id").alias("_r"))
        .select("run_id", "_r.*")
    )


def run_detail(wh: Warehouse) -> DataFrame:
    """Protocol, day, instrument, chemistry, samples and cycles of every run at its latest day."""
    return latest_rows_of_runs(wh).select(
        "run_id",
        "day_id",
        "run_description",
        "instrument_name",
        "instrument_model",
        "flowcell_name",
        "reagent_kit_name",
        "num_samples",
        "num_cycles",
    )


def run_metric_table(wh: Warehouse) -> DataFrame:
    """Every stored metric of each run's latest day: label, value to 2 decimals, unit.

    NULL values are kept; NaN stays NaN.  No platform filter applies.
    """
    latest = latest_run(wh).select("run_id", "day_id")
    rows = labelled_metrics(wh)
    return rows.join(latest, ["run_id", "day_id"], "inner").select(
        "run_id",
        "day_id",
        "metric_id",
        "metric_label",
        round_metric("value_number").alias("value"),
        "unit",
    )


def repeated_run(wh: Warehouse) -> DataFrame:
    """One row: the smallest run id stored on two or more chemistry-run days."""
    return latest_run(wh).where(F.col("days_used") >= 2).agg(F.min("run_id").alias("run_id"))


def _chosen_rows(wh: Warehouse, run_id: str | DataFrame | None) -> DataFrame:
    """The latest chemistry-run row of the chosen run (by id, or the default rule)."""
    if run_id is None:
        chosen = repeated_run(wh)
    elif isinstance(run_id, DataFrame):
        chosen = run_id.select("run_id")
    else:
        chosen = wh.spark.createDataFrame([(run_id,)], "run_id string")
    return latest_rows_of_runs(wh).join(F.broadcast(chosen), "run_id", "inner")


def peer_cohort(wh: Warehouse, run_id: str | DataFrame | None = None) -> DataFrame:
    """All chemistry runs with the chosen run's protocol, model and chemistry id.

    The chosen run is taken at its latest day; a NULL in any of the three
    keys gives an empty cohort.  ``run_id=None`` picks the smallest run id
    stored on two or more days.
    """
    key = _chosen_rows(wh, run_id).select(*COHORT_KEY).dropna()
    return chemistry_runs(wh).join(F.broadcast(key), COHORT_KEY, "left_semi").select("run_id", "day_id")


def run_vs_cohort(
    wh: Warehouse, run_id: str | DataFrame | None = None, steps: int = 200, metric: str | None = None
) -> DataFrame:
    """The cohort's density curve of one metric, with the run's own value and n.

    ``metric`` is a metric label; by default, the lowest one with a value on the
    run's latest day.  No rows when the run lacks it or fewer than two cohort
    values exist.
    """
    chosen = _chosen_rows(wh, run_id).select("run_id", "day_id", *COHORT_KEY)
    values = metric_values(wh)
    if metric is not None:
        values = values.where(F.col("metric_label") == F.lit(metric))
    own = (
        values.join(F.broadcast(chosen.select("run_id", "day_id")), ["run_id", "day_id"], "inner")
        .groupBy()
        .agg(F.min_by(F.struct("metric_label", "value"), "metric_label").alias("_o"))
        .select(F.col("_o.metric_label").alias("metric_label"), F.col("_o.value").alias("own_value"))
        .where(F.col("metric_label").isNotNull())
    )
    cohort = chemistry_runs(wh).join(
        F.broadcast(chosen.select(*COHORT_KEY).dropna()), COHORT_KEY, "left_semi"
    ).select("run_id", "day_id")
    x = values.join(cohort, ["run_id", "day_id"], "left_semi").join(
        F.broadcast(own.select("metric_label")), "metric_label", "left_semi"
    )
    curve = kde(x, ["metric_label"], "value", steps)
    return curve.join(F.broadcast(own), "metric_label", "inner").select(
        "metric_label", "grid_index", "grid_value", "density", "own_value", "n"
    )


def _cohort_values(wh: Warehouse):
    """(cohort key, label, value) of every chemistry run, and each run's own values."""
    runs = chemistry_runs(wh).select("run_id", "day_id", *COHORT_KEY).dropna(subset=COHORT_KEY)
    # Marked on the runs, which are far fewer than their values.
    latest = latest_run(wh).select("run_id", "day_id", F.lit(True).alias("_latest"))
    runs = runs.join(latest, ["run_id", "day_id"], "left")
    # Used for the counts, the ranks and the runs' own values: computed once.
    member_values = checkpointed(runs.join(metric_values(wh), ["run_id", "day_id"], "inner"))
    return member_values.drop("_latest"), member_values.where("_latest").drop("_latest")


def cohort_position_all_runs(wh: Warehouse) -> DataFrame:
    """For every run and label: cohort size and share of cohort values at or below the run's.

    A run belongs to its own cohort, so its value is one of the cohort's
    values.  The cohort values are numbered in value order by a parallel sort
    (a cohort holding a third of all runs is split across tasks); the last
    number given to a value is the count of values at or below it, which is
    then joined to the runs holding that value.
    """
    member_values, own = _cohort_values(wh)
    groups = [*COHORT_KEY, "metric_label"]
    counts = member_values.groupBy(*groups).agg(F.count("*").alias("n")).where(F.col("n") >= 2)
    # The hash spreads the runs of a frequent value over tasks, as their ids would with more to sort.
    spread = member_values.select(*groups, "value", F.xxhash64("run_id", "day_id").alias("_run"))
    ranked = row_positions(spread, ["value", "_run"], groups, "_p")
    at_or_below = ranked.groupBy(*groups, "value").agg(F.max("_p").alias("_le"))
    return (
        own.join(at_or_below, [*groups, "value"], "inner")
        .join(counts, groups, "inner")
        .select(
            "run_id",
            "metric_label",
            F.col("value").alias("own_value"),
            "n",
            (F.col("_le") / F.col("n")).alias("at_or_below"),
        )
    )


def approx_cohort_position(wh: Warehouse, step: float = 0.005, accuracy: int = 10_000) -> DataFrame:
    """Like :func:`cohort_position_all_runs`, with the share read off a quantile sketch.

    Each (cohort, label) keeps a bounded ``percentile_approx`` sketch; the
    share of a value is the largest sketch percentage whose quantile is at or
    below it.  The error is at most ``step + 1 / accuracy``.
    """
    member_values, own = _cohort_values(wh)
    groups = [*COHORT_KEY, "metric_label"]
    n_steps = int(round(1.0 / step))
    pcts = F.array(*[F.lit(i / n_steps) for i in range(n_steps + 1)])
    sketch = member_values.groupBy(*groups).agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", pcts, accuracy).alias("_q"),
    ).where(F.col("n") >= 2)
    below = F.size(F.filter("_q", lambda q: q <= F.col("value")))
    return own.join(sketch, groups, "inner").select(
        "run_id",
        "metric_label",
        F.col("value").alias("own_value"),
        "n",
        (F.greatest(below - 1, F.lit(0)).cast("double") / F.lit(float(n_steps))).alias("at_or_below"),
    )
