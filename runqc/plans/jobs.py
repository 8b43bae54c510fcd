"""Jobs over a warehouse folder.

Each function takes ``(spark, root)``, where ``root`` holds one
``<table>.parquet`` per warehouse table, runs one report or load over the
whole tables and returns its result as a DataFrame.  Parameters that pick one
protocol, model or sample have defaults a laboratory would use and can be
passed by keyword.
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runqc import functions as _functions
from runqc.operators import activity as _activity
from runqc.operators import control_rules as _control_rules
from runqc.operators import correlations as _correlations
from runqc.operators import density as _density
from runqc.operators import effects as _effects
from runqc.operators import ingest as _ingest
from runqc.operators import metrics as _metrics
from runqc.operators import models as _models
from runqc.operators import protocols as _protocols
from runqc.operators import quality as _quality
from runqc.operators import runs as _runs
from runqc.operators import samples as _samples
from runqc.operators import selections as _selections
from runqc.operators import sequencers as _sequencers
from runqc.operators import validate as _validate
from runqc.operators import views as _views
from runqc.operators.filters import select_runs as _select_runs
from runqc.plans import corrections as _corrections
from runqc.plans import legacy as _legacy
from runqc.plans import loading as _loading
from runqc.plans import protocol_files as _protocol_files
from runqc.plans import reports as _reports
from runqc.plans import saved_report as _saved_report
from runqc.plans import warehouse_init as _init
from runqc.schema import LOAD_CONTRACT
from runqc.session import scratch_path
from runqc.sources import backup as _backup
from runqc.sources import browse as _browse
from runqc.sources import csv as _csv
from runqc.sources import snapshot as _snapshot
from runqc.warehouse import Warehouse

_log = logging.getLogger(__name__)

# Oracle statements (DuckDB) of jobs defined here.
METRIC_DENSITY_SQL = _density.KDE_SQL_TEMPLATE.format(
    values_sql=f"SELECT value FROM ({_metrics.METRIC_VALUES_SQL}) WHERE metric_label = 'Yield (Gb)'",
    steps=200,
)

RUNS_WITH_METRICS_SQL = f"""
SELECT * FROM (SELECT run_id, day_id, run_description, instrument_model, instrument_name, flowcell_name,
                      reagent_kit_name, platform_id, num_cycles, num_samples
               FROM ({_protocols.PROTOCOL_RUNS_SQL}))
LEFT JOIN ({_metrics.PIVOT_METRICS_SQL}) USING (run_id, day_id)
"""

RUN_ID_FROM_FILENAME_SQL = """
SELECT source_file, split_part(regexp_extract(source_file, '[^/]*$'), '-', 1) AS prefix, count(*) AS rows,
       count(*) FILTER (WHERE coalesce(nullif(run_id, ''), '')
                              <> split_part(regexp_extract(source_file, '[^/]*$'), '-', 1)) AS mismatched
FROM landed_run_info GROUP BY source_file
"""

CONFORM_COLUMNS_SQL = """
SELECT run_id, run_folder, run_description, day_id, instrument_id, platform_id, sequencing_chemistry_id,
       flowcell_part_number, reagent_kit_part_number, num_cycles, num_samples
FROM landed_run_info
"""

RUNS_IN_PERIOD_DUCKDB_SQL = """
SELECT platform_id, run_description, count(*) AS runs, count(DISTINCT run_id) AS run_ids
FROM sequencing_run WHERE day_id BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY platform_id, run_description
"""

EXPORT_CSV_SQL = """
SELECT run_id, run_folder, run_description, strftime(day_id, '%Y-%m-%d') AS day_id, instrument_id,
       platform_id, sequencing_chemistry_id, flowcell_part_number, reagent_kit_part_number,
       CAST(num_cycles AS VARCHAR) AS num_cycles, CAST(num_samples AS VARCHAR) AS num_samples
FROM sequencing_run
"""

SNAPSHOT_RESTORE_SQL = """
SELECT 'instruments' AS table_name, count(*) AS rows, TRUE AS equal FROM instruments
UNION ALL SELECT 'sequencing_chemistry', count(*), TRUE FROM sequencing_chemistry
UNION ALL SELECT 'qc_metric_definitions', count(*), TRUE FROM qc_metric_definitions
UNION ALL SELECT 'sequencing_run', count(*), TRUE FROM sequencing_run
UNION ALL SELECT 'sequencing_qc_metrics', count(*), TRUE FROM sequencing_qc_metrics
UNION ALL SELECT 'sample_bioinfo_analyses_qc', count(*), TRUE FROM sample_bioinfo_analyses_qc
UNION ALL SELECT 'extraction_qc', count(*), TRUE FROM extraction_qc
UNION ALL SELECT 'library_qc', count(*), TRUE FROM library_qc
UNION ALL SELECT 'sequencing_qc', count(*), TRUE FROM sequencing_qc
UNION ALL SELECT 'runs', count(*), TRUE FROM runs
"""

CAST_TO_SCHEMA_SQL = f"""
WITH t AS (SELECT source_file, line_no, nullif(day_id, '') AS d, nullif(num_cycles, '') AS c,
                  nullif(num_samples, '') AS s FROM landed_run_info),
p AS (SELECT *, {_ingest._SQL_DATE.format(c="d")} AS day_id, {_ingest._SQL_INT.format(c="c")} AS num_cycles,
             {_ingest._SQL_INT.format(c="s")} AS num_samples FROM t)
SELECT source_file, line_no, day_id, num_cycles, num_samples,
       list_filter([CASE WHEN d IS NOT NULL AND day_id IS NULL THEN 'day_id' END,
                    CASE WHEN c IS NOT NULL AND num_cycles IS NULL THEN 'num_cycles' END,
                    CASE WHEN s IS NOT NULL AND num_samples IS NULL THEN 'num_samples' END],
                   lambda x: x IS NOT NULL) AS bad_columns
FROM p
"""

INIT_WAREHOUSE_SQL = """
SELECT 'sequencing_platforms' AS table_name, 2 AS rows
UNION ALL SELECT 'instruments', count(*) FROM instruments
UNION ALL SELECT 'sequencing_chemistry', count(*) FROM sequencing_chemistry
UNION ALL SELECT 'protocols', 0
UNION ALL SELECT 'day', 11323
UNION ALL SELECT 'sequencing_run', count(*) FROM sequencing_run
UNION ALL SELECT 'qc_metric_definitions', (SELECT count(*) FROM qc_metric_definitions) + (
  SELECT count(*) FROM (VALUES ('ION_READS_TOTAL'), ('ION_READ_LENGTH_MEAN'), ('ION_Q20_BASES_PCT'),
                               ('ION_LOADING_PCT'), ('ION_THROUGHPUT_MB'), ('CLUSTER_DENSITY'),
                               ('CLUSTER_PF_PCT'), ('Q30_PCT'), ('YIELD'), ('PHIX_ALIGNED_PCT')) s(metric_id)
  WHERE metric_id NOT IN (SELECT metric_id FROM qc_metric_definitions))
UNION ALL SELECT 'sequencing_qc_metrics', count(*) FROM sequencing_qc_metrics
UNION ALL SELECT 'schema_metadata', 2
UNION ALL SELECT 'samples', 0
UNION ALL SELECT 'library', 0
UNION ALL SELECT 'extraction_qc', count(*) FROM extraction_qc
UNION ALL SELECT 'library_qc', count(*) FROM library_qc
UNION ALL SELECT 'sample_bioinfo_analyses_qc', count(*) FROM sample_bioinfo_analyses_qc
UNION ALL SELECT 'runs', count(*) FROM runs
UNION ALL SELECT 'sequencing_qc', count(*) FROM sequencing_qc
"""


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root).pinned()


# -- views ---------------------------------------------------------------------
def runs_with_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Stored runs joined to their instruments; the run's platform wins."""
    return _views.runs_with_instruments(_wh(spark, root))


def runs_with_chemistry(spark: SparkSession, root: str) -> DataFrame:
    """Stored runs with chemistry columns and instrument name; the model is the chemistry's."""
    return _views.runs_with_chemistry(_wh(spark, root)).select(
        "run_id", "day_id", "run_description", "platform_id", "flowcell_part_number",
        "reagent_kit_part_number", "flowcell_name", "reagent_kit_name", "instrument_model",
        "instrument_name",
    )


def protocol_runs(spark: SparkSession, root: str) -> DataFrame:
    """Stored runs with the instrument's model and name, flowcell name and kit name."""
    return _views.protocol_runs(_wh(spark, root)).select(
        "run_id", "day_id", "run_description", "platform_id", "instrument_model",
        "instrument_name", "flowcell_name", "reagent_kit_name", "num_cycles", "num_samples",
    )


def metrics_with_definitions(spark: SparkSession, root: str) -> DataFrame:
    """Every stored metric row with its definition's name, unit and platform."""
    return _views.metrics_with_definitions(_wh(spark, root))


# -- metric labels and values ---------------------------------------------------
def metric_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display label of every metric definition."""
    return _metrics.metric_labels(_wh(spark, root))


def metric_platform_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One platform per metric label found among stored metric rows."""
    return _metrics.metric_platform_lookup(_wh(spark, root))


def applicable_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per platform, the labels with a value that belong to it or to all platforms."""
    return _metrics.applicable_metrics(_wh(spark, root))


def pivot_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per run and day, one column per metric label."""
    return _metrics.pivot_metrics(_wh(spark, root))


def runs_with_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Protocol runs with their wide metric columns."""
    return _metrics.runs_with_metrics(_wh(spark, root))


# -- protocol reports -----------------------------------------------------------
# Each takes the keywords of ``select_runs`` to narrow it to one selection.
def chemistry_metric_means(spark: SparkSession, root: str, **selection) -> DataFrame:
    """Per protocol, flowcell and kit: mean of each applicable metric and the run rows."""
    wh = _wh(spark, root)
    return _protocols.chemistry_metric_means(wh, _select_runs(wh, **selection))


def protocol_totals(spark: SparkSession, root: str, **selection) -> DataFrame:
    """Per protocol: distinct runs and total samples."""
    wh = _wh(spark, root)
    return _protocols.protocol_totals(wh, _select_runs(wh, **selection))


def protocol_instrument_share(spark: SparkSession, root: str, **selection) -> DataFrame:
    """Per protocol: run rows per instrument name and each name's share."""
    wh = _wh(spark, root)
    return _protocols.protocol_instrument_share(wh, _select_runs(wh, **selection))


def filter_options(spark: SparkSession, root: str, **selection) -> DataFrame:
    """Cascading choices: protocol, instrument model, chemistry label."""
    wh = _wh(spark, root)
    return _protocols.filter_options(wh, _select_runs(wh, **selection))


def year_bounds(spark: SparkSession, root: str, **selection) -> DataFrame:
    """First and last calendar year of each protocol's runs."""
    wh = _wh(spark, root)
    return _protocols.year_bounds(wh, _select_runs(wh, **selection))


def metric_trend(spark: SparkSession, root: str, **selection) -> DataFrame:
    """Time-series points per protocol run and metric label."""
    wh = _wh(spark, root)
    return _protocols.metric_trend(wh, _select_runs(wh, **selection))


# -- activity -------------------------------------------------------------------
def platforms(spark: SparkSession, root: str) -> DataFrame:
    """Distinct platforms that have stored runs."""
    return _activity.platforms(_wh(spark, root))


def activity_totals(spark: SparkSession, root: str, **selection) -> DataFrame:
    """Runs and samples per year and platform, with all-year and all-platform rows."""
    wh = _wh(spark, root)
    return _activity.activity_totals(wh, _select_runs(wh, **selection))


def runs_per_protocol(spark: SparkSession, root: str, **selection) -> DataFrame:
    """Run rows per protocol, year and platform, with all-year and all-platform rows."""
    wh = _wh(spark, root)
    return _activity.runs_per_protocol(wh, _select_runs(wh, **selection))


def runs_per_instrument(spark: SparkSession, root: str, **selection) -> DataFrame:
    """Run rows per instrument name, year and platform, with all-year and all-platform rows."""
    wh = _wh(spark, root)
    return _activity.runs_per_instrument(wh, _select_runs(wh, **selection))


def monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Runs, run rows and samples per calendar month and platform."""
    return _activity.monthly_activity(_wh(spark, root))


# -- run drill-down ----------------------------------------------------------------
def latest_run(spark: SparkSession, root: str) -> DataFrame:
    """Every run id's latest chemistry-run day and its number of days."""
    return _runs.latest_run(_wh(spark, root))


def run_index(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (run, day) pairs numbered by run id then day, both descending."""
    return _runs.run_index(_wh(spark, root))


def run_detail(spark: SparkSession, root: str) -> DataFrame:
    """Details of every run at its latest day."""
    return _runs.run_detail(_wh(spark, root))


def run_metric_table(spark: SparkSession, root: str) -> DataFrame:
    """Every metric of each run's latest day, rounded half to even."""
    return _runs.run_metric_table(_wh(spark, root))


def peer_cohort(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Chemistry runs sharing the chosen run's protocol, model and chemistry."""
    return _runs.peer_cohort(_wh(spark, root), run_id)


def run_vs_cohort(
    spark: SparkSession, root: str, run_id: str | None = None, metric: str | None = None
) -> DataFrame:
    """The chosen run's value of a metric label against its cohort's density curve."""
    return _runs.run_vs_cohort(_wh(spark, root), run_id, metric=metric)


def cohort_position_all_runs(spark: SparkSession, root: str) -> DataFrame:
    """For every run and label: cohort size and share of values at or below the run's."""
    return _runs.cohort_position_all_runs(_wh(spark, root))


def approx_cohort_position(spark: SparkSession, root: str) -> DataFrame:
    """The cohort share of every run and label, read off a bounded quantile sketch."""
    return _runs.approx_cohort_position(_wh(spark, root))


def metric_density(spark: SparkSession, root: str, label: str = "Yield (Gb)", steps: int = 200) -> DataFrame:
    """Exact kernel density of one label's values on a 200-point grid."""
    values = _metrics.metric_values(_wh(spark, root)).where(F.col("metric_label") == F.lit(label))
    return _density.kde(values, ["metric_label"], "value", steps).select(
        "grid_index", "grid_value", "density", "n", "bandwidth"
    )


def binned_metric_density(spark: SparkSession, root: str, steps: int = 200) -> DataFrame:
    """Kernel density of every label from linearly binned values."""
    values = _metrics.metric_values(_wh(spark, root))
    return _density.binned_kde(values, ["metric_label"], "value", steps)


# -- samples ------------------------------------------------------------------------
def bioinfo_analyses(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Sample analyses of one calendar year."""
    return _samples.bioinfo_analyses(_wh(spark, root), year).select(
        "sample_id", "run_id", "library_id", "day_id", "mean_coverage", "cov_20x",
        "percent_on_target_reads",
    )


def sample_lookup(spark: SparkSession, root: str, sample_id: str = _samples.POSITIVE_CONTROL) -> DataFrame:
    """Every analysis of one sample."""
    return _samples.sample_lookup(_wh(spark, root), sample_id).select(
        "sample_id", "run_id", "library_id", "day_id", "total_sequences", "reads_mapped",
        "mean_coverage",
    )


def sample_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct analysed sample ids, numbered in ascending order."""
    return _samples.sample_ids(_wh(spark, root))


def sample_profile(spark: SparkSession, root: str, sample_id: str = _samples.POSITIVE_CONTROL) -> DataFrame:
    """Each analysis of a sample as one row per measure, values as text."""
    return _samples.sample_profile(_wh(spark, root), sample_id)


def coverage_series(spark: SparkSession, root: str) -> DataFrame:
    """Day, mean coverage and on-target share of every analysis."""
    return _samples.coverage_series(_wh(spark, root))


def concentration_series(spark: SparkSession, root: str) -> DataFrame:
    """The newest 100 extraction concentrations, ranked."""
    return _samples.concentration_series(_wh(spark, root), "extraction_qc", 100)


def sample_qc_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per sample: extractions, libraries, analyses and latest concentrations."""
    return _samples.sample_qc_funnel(_wh(spark, root))


def sample_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Every sample analysis traced to its run, library preparation and extraction."""
    return _samples.sample_lineage(_wh(spark, root))


def control_sample_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly coverage, on-target share and analyses of the positive control."""
    return _samples.control_sample_trend(_wh(spark, root))


def approx_distinct_samples(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct samples and exact analyses per year and library."""
    return _samples.approx_distinct_samples(_wh(spark, root))


# -- legacy sequencers ---------------------------------------------------------------
def sequencer_history(spark: SparkSession, root: str, model: str = _sequencers.DEFAULT_MODEL) -> DataFrame:
    """Legacy wide QC of one instrument model."""
    return _sequencers.sequencer_history(_wh(spark, root), model)


def chemistry_run_counts(spark: SparkSession, root: str, model: str = _sequencers.DEFAULT_MODEL) -> DataFrame:
    """Legacy run rows per part-number pair of one model."""
    return _sequencers.chemistry_run_counts(_wh(spark, root), model)


def sequencer_trend(
    spark: SparkSession,
    root: str,
    model: str = _sequencers.DEFAULT_MODEL,
    metric: str = "q30",
    color_by: str = "instrument_name",
) -> DataFrame:
    """Day-ordered series of a legacy measure per part-number pair, tagged by instrument or protocol."""
    return _sequencers.sequencer_trend(_wh(spark, root), model, metric, color_by)


def yield_history(spark: SparkSession, root: str) -> DataFrame:
    """Monthly Q30 and yield per platform, legacy beside current."""
    return _sequencers.yield_history(_wh(spark, root))


# -- quality monitoring --------------------------------------------------------------
def sigma_clipped_control_limits(spark: SparkSession, root: str) -> DataFrame:
    """Control limits per chemistry and label by repeated three-sigma trimming."""
    return _quality.sigma_clipped_control_limits(_wh(spark, root))


def control_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Results of the positive control sample that break a laboratory control rule."""
    return _control_rules.control_rule_violations(_wh(spark, root))


def adjusted_metric_effects(spark: SparkSession, root: str) -> DataFrame:
    """The effect of each instrument, chemistry and protocol on every metric, the others held equal."""
    return _effects.adjusted_metric_effects(_wh(spark, root))


def metric_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Rank correlation of every pair of run metrics, and of each with sample coverage, per platform."""
    return _correlations.metric_correlations(_wh(spark, root))


def instrument_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Days where an instrument's metric level shifts."""
    return _quality.instrument_change_points(_wh(spark, root))


def approx_metric_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per protocol and label."""
    return _quality.approx_metric_quantiles(_wh(spark, root))


def metric_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per run row: expected, present and missing reporting metrics."""
    return _quality.metric_completeness(_wh(spark, root))


def instrument_metric_drift(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean and count of each label per instrument."""
    return _quality.instrument_metric_drift(_wh(spark, root))


def reference_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows breaking a declared key or reference, per check."""
    return _quality.reference_audit(_wh(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day: rows landed, late, unparsable and the largest lag."""
    return _quality.late_arrival_report(_wh(spark, root))


# -- browsing and SQL ----------------------------------------------------------------
def browse_table(spark: SparkSession, root: str, table: str = "extraction_qc") -> DataFrame:
    """One allow-listed table as stored."""
    return _browse.browse_table(_wh(spark, root), table, None, 0)


def latest_rows(spark: SparkSession, root: str) -> DataFrame:
    """The newest 100 stored runs, ranked."""
    return _browse.latest_rows(_wh(spark, root), "sequencing_run", 100).select(
        "rank", "run_id", "day_id", "run_description", "instrument_id", "platform_id", "num_samples"
    )


def recent_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The newest 200 stored metric rows with definitions, ranked."""
    return _browse.recent_metrics(_wh(spark, root), 200)


def recent_metric_series(spark: SparkSession, root: str) -> DataFrame:
    """Non-missing points of the most frequent metric among the newest 200 rows."""
    return _browse.recent_metric_series(_wh(spark, root), None, 200)


RUNS_IN_PERIOD_SQL = """
SELECT platform_id, run_description, count(*) AS runs, count(DISTINCT run_id) AS run_ids
FROM sequencing_run
WHERE day_id BETWEEN :first_day AND :last_day
GROUP BY platform_id, run_description
"""


def run_sql(spark: SparkSession, root: str) -> DataFrame:
    """A user's parameterised SQL: runs per platform and protocol within a period."""
    return _browse.run_sql(
        _wh(spark, root),
        RUNS_IN_PERIOD_SQL,
        ["sequencing_run"],
        first_day=dt.date(2024, 1, 1),
        last_day=dt.date(2024, 12, 31),
    )


# -- loading (into a new warehouse layered over ``root``) ------------------------------
def _load_wh(spark: SparkSession, root: str, label: str) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, label), base=root)


def load_run_info(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed run-info rows into a new warehouse over ``root``; outcome per row."""
    wh = _load_wh(spark, root, "load-info")
    return _ingest.info_result(_ingest.load_run_info(wh, wh.table("landed_run_info")))


def load_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Load run-info then metric rows into a new warehouse over ``root``; outcome per metric row."""
    wh = _load_wh(spark, root, "load-metrics")
    _ingest.load_run_info(wh, wh.table("landed_run_info"))
    return _ingest.metrics_result(_ingest.load_run_metrics(wh, wh.table("landed_run_metrics")))


def _folder_load(wh: Warehouse) -> DataFrame:
    return _ingest.load_run_folder(wh, wh.table("landed_run_info"), wh.table("landed_run_metrics"))


def load_run_folder(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed info and paired metrics rows; outcome per landed row."""
    return _folder_load(_load_wh(spark, root, "load-folder"))


def migrate_legacy_runs(spark: SparkSession, root: str) -> DataFrame:
    """Move the legacy QC rows into the stored runs and metrics; outcome per legacy run and day."""
    return _legacy.migrate_legacy_runs(_load_wh(spark, root, "legacy"))


def _corrected(wh: Warehouse) -> DataFrame:
    return _corrections.apply_corrections(wh, wh.table("landed_run_info"), wh.table("landed_run_metrics"))


def apply_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed rows and let resubmitted ones correct stored values; one row per changed field."""
    return _corrected(_load_wh(spark, root, "corrections"))


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per source file of a folder load: rows read and rows per status."""
    return _ingest.load_report(_folder_load(_load_wh(spark, root, "load-report")))


def idempotent_reload(spark: SparkSession, root: str) -> DataFrame:
    """Load the same landing twice; report the second load's outcome per status."""
    wh = _load_wh(spark, root, "reload")
    _folder_load(wh)
    second = _folder_load(wh)
    return second.groupBy("table_name", "status").agg(F.count("*").alias("rows"))


def quarantine_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected landed row with its raw run id, day and reason."""
    wh = _load_wh(spark, root, "quarantine")
    _folder_load(wh)
    return _ingest.quarantine(wh)


# Tables that arrive as single CSV files, with the headers that each must have.
TABLE_FILES_CONTRACT = {name: LOAD_CONTRACT[name] for name in ("extraction_qc", "library_qc", "instruments", "runs")}


def load_table_files(spark: SparkSession, root: str) -> DataFrame:
    """Load the CSV files that arrived for other tables into a new warehouse over ``root``; outcome per file."""
    wh = _load_wh(spark, root, "table-files")
    contract = scratch_path(spark, "load-contract")
    spark.createDataFrame([(json.dumps(TABLE_FILES_CONTRACT),)], "text string").coalesce(1).write.text(contract)
    return _loading.load_table_files(wh, wh.table("landed_table_files"), contract)


def refresh_protocol_report(spark: SparkSession, root: str) -> DataFrame:
    """Save the protocol report, load the landed runs and metrics, and bring the report up to date from these."""
    wh = _load_wh(spark, root, "saved-report")
    _saved_report.save_protocol_report(wh)
    _folder_load(wh)
    return _saved_report.refresh_protocol_report(wh)


def insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Stored runs after merging the typed landed runs into a new warehouse over ``root`` (stored rows win)."""
    wh = _load_wh(spark, root, "merge-runs")
    return _ingest.insert_if_absent(wh, wh.table("landed_run_info"))


def init_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Create missing tables with seeds over ``root``; rows per table."""
    return _init.init_warehouse(_load_wh(spark, root, "init"))


def calendar_days(spark: SparkSession, root: str) -> DataFrame:
    """The day dimension; logs how many stored runs fall outside it."""
    outside = _init.runs_outside_calendar(_wh(spark, root)).first()[0]
    _log.warning("stored runs dated outside the calendar: %d", outside)
    return _init.calendar_days(spark)


# -- validation of landed rows ----------------------------------------------------------
def conform_columns(spark: SparkSession, root: str) -> DataFrame:
    """Landed run rows reduced to the run table's columns."""
    return _validate.conform_columns(_wh(spark, root).table("landed_run_info"), "sequencing_run")


def blank_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Landed metric rows with empty strings read as NULL."""
    return _validate.blank_to_null(_wh(spark, root).table("landed_run_metrics"))


def cast_to_schema(spark: SparkSession, root: str) -> DataFrame:
    """Landed run text parsed to stored types, with the columns that failed."""
    landed = _wh(spark, root).table("landed_run_info")
    return _validate.cast_to_schema(landed, "sequencing_run").select(
        "source_file", "line_no", "day_id", "num_cycles", "num_samples", "bad_columns"
    )


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Landed run rows missing a required column."""
    return _validate.check_not_null(_wh(spark, root).table("landed_run_info"))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Landed run rows with an unknown reference or a date outside the calendar."""
    wh = _wh(spark, root)
    return _validate.check_foreign_keys(wh, wh.table("landed_run_info"))


def run_id_from_filename(spark: SparkSession, root: str) -> DataFrame:
    """Per landed info file: its name prefix, rows, and rows whose run id differs from it."""
    landed = _wh(spark, root).table("landed_run_info")
    prefix = _functions.run_id_from_filename("source_file")
    run_id = F.coalesce(_functions.blank_to_null("run_id"), F.lit(""))
    return landed.groupBy("source_file").agg(
        F.first(prefix).alias("prefix"),
        F.count("*").alias("rows"),
        F.count_if(run_id != prefix).alias("mismatched"),
    )


# -- exports and snapshots ----------------------------------------------------------------
def export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the stored runs as CSV and read them back as text."""
    out = scratch_path(spark, "export") + "/sequencing_run"
    _csv.export_csv(_wh(spark, root).table("sequencing_run"), out)
    return _csv.read_export(spark, out)


SNAPSHOT_TABLES = [
    "instruments", "sequencing_chemistry", "qc_metric_definitions", "sequencing_run",
    "sequencing_qc_metrics", "sample_bioinfo_analyses_qc", "extraction_qc", "library_qc",
    "sequencing_qc", "runs",
]


def snapshot_restore(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot ten tables, restore them into an empty warehouse and compare."""
    source = _wh(spark, root)
    folder = scratch_path(spark, "snapshot")
    _snapshot.snapshot(source, folder, SNAPSHOT_TABLES)
    target = Warehouse(spark, scratch_path(spark, "restored"))
    _snapshot.restore(folder, target, SNAPSHOT_TABLES)
    rows = []
    for name in SNAPSHOT_TABLES:
        restored = target.table(name)
        rows.append((name, restored.count(), _snapshot.same_rows(source.table(name), restored)))
    return spark.createDataFrame(rows, "table_name string, rows long, equal boolean")


def incremental_backup(spark: SparkSession, root: str) -> DataFrame:
    """Back up ten tables, again after a load and after corrections, and compare each restored backup."""
    wh = _load_wh(spark, root, "backed-up")
    folder = scratch_path(spark, "backups")
    rows = []
    for change in (None, _folder_load, _corrected):
        if change is not None:
            change(wh)
        number = _backup.back_up(wh, folder, SNAPSHOT_TABLES)
        target = Warehouse(spark, scratch_path(spark, "restored"))
        _backup.restore_backup(folder, number, target)
        held = {r.table_name: r.stored_rows for r in _backup.backups(spark, folder).where(F.col("backup") == number).collect()}
        for name in SNAPSHOT_TABLES:
            restored = target.table(name)
            rows.append((number, name, held[name], restored.count(), _snapshot.same_rows(wh.table(name), restored)))
    return spark.createDataFrame(rows, "backup int, table_name string, stored_rows long, restored_rows long, equal boolean")


def export_protocol_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write each protocol's chemistry table as a CSV file, and read the files back."""
    out = scratch_path(spark, "protocol-tables")
    _protocol_files.export_protocol_tables(_wh(spark, root), out)
    return _protocol_files.read_protocol_tables(spark, out)


# -- reports over all protocols ---------------------------------------------------------------
def protocol_report_all(spark: SparkSession, root: str) -> DataFrame:
    """Totals, instrument shares and chemistry means of every protocol, written as three tables."""
    out = scratch_path(spark, "protocol-report")
    return _reports.protocol_report_all(_wh(spark, root), out)


def run_report_all(spark: SparkSession, root: str) -> DataFrame:
    """Details, metrics and cohort density curves of every run, written as three tables."""
    return _reports.run_report_all(_wh(spark, root), scratch_path(spark, "run-report"))


def sequencer_report_all(spark: SparkSession, root: str) -> DataFrame:
    """Every measure's series per flowcell and kit, for all sequencer models, written with the counts behind them."""
    return _reports.sequencer_report_all(_wh(spark, root), scratch_path(spark, "sequencer-report"))


def selection_cube(spark: SparkSession, root: str) -> DataFrame:
    """Runs, values and mean of each metric for every selection of the report pages."""
    return _selections.selection_cube(_wh(spark, root))


# -- learned views ----------------------------------------------------------------------------
def yield_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Predicted yield of every run, trained outside a held-out fifth."""
    return _models.yield_prediction(_wh(spark, root))


def run_clusters(spark: SparkSession, root: str) -> DataFrame:
    """k-means clusters of each platform's runs by metric profile."""
    return _models.run_clusters(_wh(spark, root))


def run_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Robust anomaly score of every run, ranked."""
    return _models.run_anomaly_scores(_wh(spark, root))
