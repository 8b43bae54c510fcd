"""Validated, idempotent loading of landed run and metric rows.

A load classifies every landed row once, in this order (the first failure
wins): the text casts; the NOT NULL columns; the key already stored
(``duplicate``); the references (``foreign_key``); and, among the rows left,
the first row per key by ``source_file`` then ``line_no`` is ``inserted`` and
the others are ``duplicate``.  A stored row always wins and is never updated.

The classified rows are written to a staging folder and read back before
anything is appended, so the result never re-evaluates against its own
appends.  Rows are appended once per table per load (runs before metrics),
and a rerun over the same landing inserts nothing: every key it could insert
is then stored.  An interrupted load is resumed by simply running it again.

Scale: the landing is parsed once, and compared with the stored tables' key
columns only; a landing small enough is broadcast against the stored keys, so the
stored fact table is scanned (two columns) but not shuffled.  Whether a key is
stored and which of its rows is the first come from one partial aggregate.  Only
keys that are stored or landed repeatedly are joined back, which stays parallel
even if one key holds a large share of the landing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runqc.functions import blank_to_null, file_directory, file_prefix
from runqc.functions import parse_date, parse_double, parse_int
from runqc.operators.key_filter import may_match
from runqc.operators.validate import in_calendar, typed_columns
from runqc.schema import LANDING_COLUMNS, PLATFORM_IDS, TABLES
from runqc.session import PARQUET_CODEC, checkpointed
from runqc.warehouse import Warehouse, path_exists, broadcast_if_small

RUN_TEXT = TABLES["sequencing_run"].columns
METRIC_TEXT = TABLES["sequencing_qc_metrics"].columns
STATUSES = ("inserted", "duplicate", "rejected", "skipped")

# Text parsing in SQL, used by the statements below: a real yyyy-MM-dd date,
# a signed 32-bit integer with spaces allowed, a decimal number or NaN.
_SQL_DATE = """CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
              THEN try_strptime({c}, '%Y-%m-%d')::DATE END"""
_SQL_INT = """CASE WHEN regexp_matches({c}, '^\\s*[+-]?[0-9]+\\s*$')
                   AND TRY_CAST(trim({c}) AS HUGEINT) BETWEEN -2147483648 AND 2147483647
              THEN TRY_CAST(trim({c}) AS INTEGER) END"""
_SQL_DOUBLE = """CASE WHEN regexp_matches({c}, '^\\s*(?i:nan)\\s*$') THEN CAST('NaN' AS DOUBLE)
              WHEN regexp_matches({c}, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')
              THEN TRY_CAST(trim({c}) AS DOUBLE) END"""

# Classification of landed run-info rows (one row per landed row), as a
# template over the stored runs relation.
_LOAD_INFO_TEMPLATE = f"""
WITH t AS (
  SELECT source_file, line_no, nullif(run_id, '') AS run_id, nullif(run_folder, '') AS run_folder,
         nullif(day_id, '') AS day_raw, nullif(instrument_id, '') AS instrument_id,
         nullif(platform_id, '') AS platform_id, nullif(sequencing_chemistry_id, '') AS chem,
         nullif(num_cycles, '') AS cyc_raw, nullif(num_samples, '') AS smp_raw
  FROM landed_run_info
),
p AS (
  SELECT *, {_SQL_DATE.format(c="day_raw")} AS day_id,
         {_SQL_INT.format(c="cyc_raw")} AS cyc, {_SQL_INT.format(c="smp_raw")} AS smp
  FROM t
),
c AS (
  SELECT *,
    CASE
      WHEN (day_raw IS NOT NULL AND day_id IS NULL) OR (cyc_raw IS NOT NULL AND cyc IS NULL)
           OR (smp_raw IS NOT NULL AND smp IS NULL) THEN 'cast'
      WHEN run_id IS NULL OR run_folder IS NULL OR day_id IS NULL OR platform_id IS NULL THEN 'not_null'
      WHEN EXISTS (SELECT 1 FROM __RUNS__ s WHERE s.run_id = p.run_id AND s.day_id = p.day_id) THEN 'stored'
      WHEN (instrument_id IS NOT NULL AND instrument_id NOT IN (SELECT instrument_id FROM instruments))
           OR (chem IS NOT NULL AND chem NOT IN (SELECT sequencing_chemistry_id FROM sequencing_chemistry))
           OR platform_id NOT IN ('ILLUMINA', 'THERMOFISHER')
           OR day_id < DATE '2020-01-01' OR day_id > DATE '2050-12-31' THEN 'foreign_key'
    END AS verdict
  FROM p
)
SELECT source_file, line_no, run_id, day_id,
  CASE WHEN verdict = 'stored' THEN 'duplicate'
       WHEN verdict IS NOT NULL THEN 'rejected'
       WHEN row_number() OVER (PARTITION BY run_id, day_id, verdict IS NULL
                               ORDER BY source_file, line_no) = 1 THEN 'inserted'
       ELSE 'duplicate' END AS status,
  CASE WHEN verdict IN ('cast', 'not_null', 'foreign_key') THEN verdict END AS reason
FROM c
"""

LOAD_RUN_INFO_SQL = _LOAD_INFO_TEMPLATE.replace("__RUNS__", "sequencing_run")

# Classification of landed metric rows after the run-info load, as a
# template over the relation of read metric rows and of inserted info keys.
_LOAD_METRICS_TEMPLATE = """
WITH info AS ({info_sql}),
t AS (
  SELECT source_file, line_no, nullif(run_id, '') AS run_id, nullif(day_id, '') AS day_raw,
         nullif(metric_id, '') AS metric_id, nullif(value_number, '') AS value_raw
  FROM ({metrics_rows})
),
p AS (SELECT *, {date} AS day_id, {double} AS value FROM t),
c AS (
  SELECT *,
    CASE
      WHEN (day_raw IS NOT NULL AND day_id IS NULL) OR (value_raw IS NOT NULL AND value IS NULL) THEN 'cast'
      WHEN run_id IS NULL OR day_id IS NULL OR metric_id IS NULL THEN 'not_null'
      WHEN EXISTS (SELECT 1 FROM {stored_metrics} s
                   WHERE s.run_id = p.run_id AND s.day_id = p.day_id AND s.metric_id = p.metric_id) THEN 'stored'
      WHEN metric_id NOT IN (SELECT metric_id FROM qc_metric_definitions)
           OR NOT (EXISTS (SELECT 1 FROM {runs} s WHERE s.run_id = p.run_id AND s.day_id = p.day_id)
                   OR EXISTS (SELECT 1 FROM info i WHERE i.status = 'inserted'
                              AND i.run_id = p.run_id AND i.day_id = p.day_id)) THEN 'foreign_key'
    END AS verdict
  FROM p
)
SELECT source_file, line_no, run_id, day_id, metric_id, value,
  CASE WHEN verdict = 'stored' THEN 'duplicate'
       WHEN verdict IS NOT NULL THEN 'rejected'
       WHEN row_number() OVER (PARTITION BY run_id, day_id, metric_id, verdict IS NULL
                               ORDER BY source_file, line_no) = 1 THEN 'inserted'
       ELSE 'duplicate' END AS status,
  CASE WHEN verdict IN ('cast', 'not_null', 'foreign_key') THEN verdict END AS reason
FROM c
"""

LOAD_RUN_METRICS_SQL = _LOAD_METRICS_TEMPLATE.format(
    info_sql=LOAD_RUN_INFO_SQL,
    metrics_rows="SELECT * FROM landed_run_metrics",
    runs="sequencing_run",
    stored_metrics="sequencing_qc_metrics",
    date=_SQL_DATE.format(c="day_raw"),
    double=_SQL_DOUBLE.format(c="value_raw"),
)

# Metrics files are read only when an info file of the same folder and prefix landed.
_PAIRED_METRICS_SQL = """
SELECT m.*, EXISTS (
  SELECT 1 FROM landed_run_info i
  WHERE regexp_extract(i.source_file, '^(.*)/[^/]*$', 1) = regexp_extract(m.source_file, '^(.*)/[^/]*$', 1)
    AND split_part(regexp_extract(i.source_file, '[^/]*$'), '-sequencing-', 1)
      = split_part(regexp_extract(m.source_file, '[^/]*$'), '-sequencing-', 1)
) AS paired
FROM landed_run_metrics m
"""

LOAD_RUN_FOLDER_SQL = f"""
WITH paired AS ({_PAIRED_METRICS_SQL}),
metrics AS ({_LOAD_METRICS_TEMPLATE.format(
    info_sql=LOAD_RUN_INFO_SQL,
    metrics_rows="SELECT * FROM paired WHERE paired",
    runs="sequencing_run",
    stored_metrics="sequencing_qc_metrics",
    date=_SQL_DATE.format(c="day_raw"),
    double=_SQL_DOUBLE.format(c="value_raw"),
)})
SELECT 'info' AS table_name, source_file, line_no, status, reason FROM ({LOAD_RUN_INFO_SQL})
UNION ALL
SELECT 'metrics', source_file, line_no, status, reason FROM metrics
UNION ALL
SELECT 'metrics', source_file, line_no, 'skipped', CAST(NULL AS VARCHAR) FROM paired WHERE NOT paired
"""

LOAD_REPORT_SQL = f"""
SELECT table_name, source_file, count(*) AS rows_read,
       count(*) FILTER (WHERE status = 'inserted') AS inserted,
       count(*) FILTER (WHERE status = 'duplicate') AS duplicates,
       count(*) FILTER (WHERE status = 'rejected') AS rejected,
       count(*) FILTER (WHERE status = 'skipped') AS skipped
FROM ({LOAD_RUN_FOLDER_SQL}) GROUP BY table_name, source_file
"""

# Stored metrics after one folder load: the stored rows plus the inserted ones.
FOLDER_LOADED_METRICS_SQL = f"""
WITH paired AS ({_PAIRED_METRICS_SQL}),
metrics AS ({_LOAD_METRICS_TEMPLATE.format(
    info_sql=LOAD_RUN_INFO_SQL,
    metrics_rows="SELECT * FROM paired WHERE paired",
    runs="sequencing_run",
    stored_metrics="sequencing_qc_metrics",
    date=_SQL_DATE.format(c="day_raw"),
    double=_SQL_DOUBLE.format(c="value_raw"),
)})
SELECT run_id, day_id, metric_id, value_number FROM sequencing_qc_metrics
UNION ALL
SELECT run_id, day_id, metric_id, value FROM metrics WHERE status = 'inserted'
"""

QUARANTINE_REJECTS_SQL = f"""
WITH outcome AS ({LOAD_RUN_FOLDER_SQL})
SELECT o.table_name, o.source_file, o.line_no, l.run_id, l.day_id, o.reason, l.landed_at
FROM outcome o JOIN landed_run_info l USING (source_file, line_no)
WHERE o.table_name = 'info' AND o.status = 'rejected'
UNION ALL
SELECT o.table_name, o.source_file, o.line_no, l.run_id, l.day_id, o.reason, l.landed_at
FROM outcome o JOIN landed_run_metrics l USING (source_file, line_no)
WHERE o.table_name = 'metrics' AND o.status = 'rejected'
"""

def _folder_sql(runs: str, stored_metrics: str) -> str:
    info = _LOAD_INFO_TEMPLATE.replace("__RUNS__", runs)
    metrics = _LOAD_METRICS_TEMPLATE.format(
        info_sql=info,
        metrics_rows="SELECT * FROM paired WHERE paired",
        runs=runs,
        stored_metrics=stored_metrics,
        date=_SQL_DATE.format(c="day_raw"),
        double=_SQL_DOUBLE.format(c="value_raw"),
    )
    return f"""
WITH paired AS ({_PAIRED_METRICS_SQL}),
metrics AS ({metrics})
SELECT 'info' AS table_name, source_file, line_no, status, reason FROM ({info})
UNION ALL
SELECT 'metrics', source_file, line_no, status, reason FROM metrics
UNION ALL
SELECT 'metrics', source_file, line_no, 'skipped', CAST(NULL AS VARCHAR) FROM paired WHERE NOT paired
"""


# The second of two folder loads of the same landing, classified against the
# tables as the first load left them.
_RUNS_AFTER_FIRST_LOAD = f"""(
  SELECT run_id, day_id FROM sequencing_run
  UNION ALL
  SELECT run_id, day_id FROM ({LOAD_RUN_INFO_SQL}) WHERE status = 'inserted'
)"""

IDEMPOTENT_RELOAD_SQL = f"""
SELECT table_name, status, count(*) AS rows
FROM ({_folder_sql(_RUNS_AFTER_FIRST_LOAD, "(" + FOLDER_LOADED_METRICS_SQL + ")")})
GROUP BY ALL
"""

INSERT_IF_ABSENT_SQL = f"""
WITH t AS (
  SELECT source_file, line_no, nullif(run_id, '') AS run_id, nullif(run_folder, '') AS run_folder,
         nullif(run_description, '') AS run_description, nullif(day_id, '') AS day_raw,
         nullif(instrument_id, '') AS instrument_id, nullif(platform_id, '') AS platform_id,
         nullif(sequencing_chemistry_id, '') AS sequencing_chemistry_id,
         nullif(flowcell_part_number, '') AS flowcell_part_number,
         nullif(reagent_kit_part_number, '') AS reagent_kit_part_number,
         nullif(num_cycles, '') AS cyc_raw, nullif(num_samples, '') AS smp_raw
  FROM landed_run_info
),
p AS (
  SELECT *, {_SQL_DATE.format(c="day_raw")} AS day_id, {_SQL_INT.format(c="cyc_raw")} AS num_cycles,
         {_SQL_INT.format(c="smp_raw")} AS num_samples
  FROM t
),
ok AS (
  SELECT * FROM p
  WHERE NOT ((day_raw IS NOT NULL AND day_id IS NULL) OR (cyc_raw IS NOT NULL AND num_cycles IS NULL)
             OR (smp_raw IS NOT NULL AND num_samples IS NULL))
    AND run_id IS NOT NULL AND run_folder IS NOT NULL AND day_id IS NOT NULL AND platform_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM sequencing_run s WHERE s.run_id = p.run_id AND s.day_id = p.day_id)
),
first AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, day_id ORDER BY source_file, line_no) AS rn FROM ok
)
SELECT run_id, run_folder, run_description, day_id, instrument_id, platform_id, sequencing_chemistry_id,
       flowcell_part_number, reagent_kit_part_number, num_cycles, num_samples FROM sequencing_run
UNION ALL
SELECT run_id, run_folder, run_description, day_id, instrument_id, platform_id, sequencing_chemistry_id,
       flowcell_part_number, reagent_kit_part_number, num_cycles, num_samples FROM first WHERE rn = 1
"""


INFO_QUARANTINE = "rejected_run_info"
METRICS_QUARANTINE = "rejected_run_metrics"


def _status(cast_fail: Column, null_fail: Column, stored: Column, fk_fail: Column) -> Column:
    return (
        F.when(cast_fail, F.lit("rejected"))
        .when(null_fail, F.lit("rejected"))
        .when(stored, F.lit("duplicate"))
        .when(fk_fail, F.lit("rejected"))
    )


def _reason(cast_fail: Column, null_fail: Column, stored: Column, fk_fail: Column) -> Column:
    return (
        F.when(cast_fail, F.lit("cast"))
        .when(null_fail, F.lit("not_null"))
        .when(stored, F.lit(None).cast("string"))
        .when(fk_fail, F.lit("foreign_key"))
    )


def _complete(keys: list[str]) -> str:
    return " AND ".join(f"{k} IS NOT NULL" for k in keys)


def _stored_among(rows: DataFrame, stored_keys: DataFrame, keys: list[str]) -> DataFrame:
    """The stored keys that occur in ``rows``, and a few more when ``rows`` are too many to broadcast."""
    probe = rows.select(*keys).where(_complete(keys))
    sized = broadcast_if_small(probe)
    stored = stored_keys.select(*keys)
    return stored.where(may_match(probe, keys)) if sized is probe else stored.join(sized, keys, "left_semi")


def _flag_hits(rows: DataFrame, stored_keys: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: whether the row's key occurs in ``stored_keys``.

    Stored keys that the landing lacks are dropped before they are shuffled.
    """
    hits = _stored_among(rows, stored_keys, keys).distinct().withColumn(flag, F.lit(True))
    return rows.join(hits, keys, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _flag_stored_and_first(rows: DataFrame, stored_keys: DataFrame, keys: list[str], passing: Column) -> DataFrame:
    """Add ``_stored``, whether the row's key is stored, and ``_first``.

    ``_first`` tells whether a passing row is the first of its key by
    (source_file, line_no).
    """
    place = F.struct("source_file", "line_no")
    landed = rows.where(passing).where(_complete(keys)).select(*keys, place.alias("_place"))
    stored = _stored_among(rows, stored_keys, keys)
    stored = stored.withColumn("_place", F.lit(None).cast(landed.schema["_place"].dataType))
    found = landed.unionByName(stored).groupBy(*keys).agg(
        F.min("_place").alias("_win"), F.count("*").alias("_n"), F.max(F.col("_place").isNull()).alias("_stored")
    )
    # Any other key has one landed row, which is the first.
    contested = found.where("_stored OR _n > 1").drop("_n")
    return rows.join(contested, keys, "left").withColumns({
        "_stored": F.coalesce("_stored", F.lit(False)),
        "_first": F.coalesce(place == F.col("_win"), F.lit(True)),
    }).drop("_win")


def _missing_keys(rows: DataFrame, stored_keys: DataFrame, keys: list[str]) -> DataFrame:
    """The keys of ``rows`` that ``stored_keys`` lacks; broadcast unless there are many."""
    landed = rows.select(*keys).where(_complete(keys)).distinct()
    missing = landed.join(_stored_among(rows, stored_keys, keys), keys, "left_anti")
    return broadcast_if_small(checkpointed(missing, "missing-keys"))


def _outcome(status: Column, first_wins: bool) -> Column:
    """The status of a row; the first passing row per key is inserted and the others are duplicates."""
    if not first_wins:
        return status
    return F.coalesce(status, F.when(F.col("_first"), F.lit("inserted")).otherwise(F.lit("duplicate")))


def _first_wins(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Among rows still unclassified, the first per key by (source_file, line_no) is inserted."""
    open_rows = rows.where(F.col("status").isNull())
    winners = open_rows.groupBy(*keys).agg(
        F.min(F.struct("source_file", "line_no")).alias("_win")
    )
    joined = rows.join(winners, keys, "left")
    first = F.struct("source_file", "line_no") == F.col("_win")
    return joined.withColumn(
        "status",
        F.when(F.col("status").isNotNull(), F.col("status"))
        .when(first, F.lit("inserted"))
        .otherwise(F.lit("duplicate")),
    ).drop("_win")


def classify_run_info(wh: Warehouse, landed: DataFrame, first_wins: bool = True) -> DataFrame:
    """Classify landed run-info rows; adds typed columns, ``status`` and ``reason``.

    Output keeps ``source_file``, ``line_no``, ``landed_at``, the raw text as
    ``raw_<column>`` and the typed run columns.  ``unknown_reference`` tells
    whether the references fail, also for rows that an earlier check decides.
    With ``first_wins=False`` the rows that pass every check keep a NULL status
    (candidates for insertion).
    """
    text = landed.select(
        "source_file",
        "line_no",
        "landed_at",
        *[F.col(c).alias(f"raw_{c}") for c in RUN_TEXT],
        *[blank_to_null(c).alias(c) for c in RUN_TEXT],
    )
    typed = text.select(
        "*",
        parse_date("day_id").alias("_day"),
        parse_int("num_cycles").alias("_cycles"),
        parse_int("num_samples").alias("_samples"),
    )
    cast_fail = (
        (F.col("day_id").isNotNull() & F.col("_day").isNull())
        | (F.col("num_cycles").isNotNull() & F.col("_cycles").isNull())
        | (F.col("num_samples").isNotNull() & F.col("_samples").isNull())
    )
    typed = (
        typed.withColumn("_cast", cast_fail)
        .drop("day_id", "num_cycles", "num_samples")
        .withColumnRenamed("_day", "day_id")
        .withColumnRenamed("_cycles", "num_cycles")
        .withColumnRenamed("_samples", "num_samples")
    )
    null_fail = F.greatest(*[F.col(c).isNull() for c in ("run_id", "run_folder", "day_id", "platform_id")])
    typed = _stage(wh, typed, "landed-runs")
    inst = wh.dim_distinct("instruments", F.col("instrument_id").alias("_iid"))
    chem = wh.dim_distinct("sequencing_chemistry", F.col("sequencing_chemistry_id").alias("_cid"))
    typed = typed.join(inst, F.col("instrument_id") == F.col("_iid"), "left").join(
        chem, F.col("sequencing_chemistry_id") == F.col("_cid"), "left"
    )
    fk_fail = (
        (F.col("instrument_id").isNotNull() & F.col("_iid").isNull())
        | (F.col("sequencing_chemistry_id").isNotNull() & F.col("_cid").isNull())
        | ~F.col("platform_id").isin(*PLATFORM_IDS)
        | ~in_calendar(F.col("day_id"))
    )
    typed = typed.withColumn("unknown_reference", fk_fail).drop("_iid", "_cid")
    unknown = F.col("unknown_reference")
    passing = ~F.col("_cast") & ~null_fail & ~F.coalesce(unknown, F.lit(False))
    typed = _flag_stored_and_first(typed, wh.table("sequencing_run"), ["run_id", "day_id"], passing)
    args = (F.col("_cast"), null_fail, F.col("_stored"), unknown)
    classified = typed.withColumns({"status": _outcome(_status(*args), first_wins), "reason": _reason(*args)})
    return classified.drop("_cast", "_stored", "_first")


def classify_run_metrics(
    wh: Warehouse, landed: DataFrame, first_wins: bool = True, check_parent: bool = True
) -> DataFrame:
    """Classify landed metric rows against stored metrics and stored runs.

    Run parents are read from ``sequencing_run`` as it is when this runs, so
    a folder load appends its inserted runs first.  ``check_parent=False``
    leaves the run-parent check to a later step (a stream whose runs may
    still be arriving); ``first_wins=False`` leaves passing rows unclassified.
    """
    text = landed.select(
        "source_file",
        "line_no",
        "landed_at",
        *[F.col(c).alias(f"raw_{c}") for c in METRIC_TEXT],
        *[blank_to_null(c).alias(c) for c in METRIC_TEXT],
    )
    typed = text.select(
        "source_file",
        "line_no",
        "landed_at",
        *[f"raw_{c}" for c in METRIC_TEXT],
        "run_id",
        "metric_id",
        parse_date("day_id").alias("day_id"),
        parse_double("value_number").alias("value"),
        (
            (F.col("day_id").isNotNull() & parse_date("day_id").isNull())
            | (F.col("value_number").isNotNull() & parse_double("value_number").isNull())
        ).alias("_cast"),
    )
    null_fail = F.greatest(*[F.col(c).isNull() for c in ("run_id", "day_id", "metric_id")])
    landed = _stage(wh, typed, "landed-metrics")
    # Whether the references fail is the same for all rows of a key.
    passing = ~F.col("_cast") & ~null_fail
    keys = ["run_id", "day_id", "metric_id"]
    typed = _flag_stored_and_first(landed, wh.table("sequencing_qc_metrics"), keys, passing)
    if check_parent:
        orphans = _missing_keys(landed, wh.table("sequencing_run"), ["run_id", "day_id"])
        typed = typed.join(orphans.withColumn("_orphan", F.lit(True)), ["run_id", "day_id"], "left")
    else:
        typed = typed.withColumn("_orphan", F.lit(None).cast("boolean"))
    defs = wh.dim_distinct("qc_metric_definitions", F.col("metric_id").alias("_mid"))
    typed = typed.join(defs, F.col("metric_id") == F.col("_mid"), "left")
    fk_fail = F.col("_mid").isNull() | F.coalesce("_orphan", F.lit(False))
    args = (F.col("_cast"), null_fail, F.col("_stored"), fk_fail)
    classified = typed.withColumns({"status": _outcome(_status(*args), first_wins), "reason": _reason(*args)})
    return classified.drop("_mid", "_cast", "_stored", "_first", "_orphan")


def _stage(wh: Warehouse, df: DataFrame, label: str) -> DataFrame:
    """Write classified rows once and read them back (cuts lineage before appends)."""
    path = f"{wh.path}/_staging/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path, compression=PARQUET_CODEC)
    return wh.spark.read.parquet(path)


def _insert_run_info(wh: Warehouse, landed: DataFrame) -> DataFrame:
    staged = _stage(wh, classify_run_info(wh, landed), "run-info")
    wh.append("sequencing_run", staged.where(F.col("status") == "inserted").select(*RUN_TEXT))
    return staged


def _insert_run_metrics(wh: Warehouse, landed: DataFrame) -> DataFrame:
    staged = _stage(wh, classify_run_metrics(wh, landed), "run-metrics")
    inserted = staged.where(F.col("status") == "inserted").select(
        "run_id", "day_id", "metric_id", F.col("value").alias("value_number")
    )
    wh.append("sequencing_qc_metrics", inserted)
    return staged


def load_run_info(wh: Warehouse, landed: DataFrame) -> DataFrame:
    """Load landed run-info rows; returns every landed row with its status.

    Inserted rows are appended, typed, to ``sequencing_run``; rejected rows
    go, with their raw text and reason, to ``rejected_run_info``.
    """
    staged = _insert_run_info(wh, landed)
    append_rejected(wh, INFO_QUARANTINE, rejected_rows(staged))
    return staged


def load_run_metrics(wh: Warehouse, landed: DataFrame) -> DataFrame:
    """Load landed metric rows after the run-info load; returns every row with its status."""
    staged = _insert_run_metrics(wh, landed)
    append_rejected(wh, METRICS_QUARANTINE, rejected_rows(staged))
    return staged


def rejected_rows(staged: DataFrame) -> DataFrame:
    """The rejected rows of a classified landing, as they landed, with their reason."""
    text = [F.col(c).alias(c.removeprefix("raw_")) for c in staged.columns if c.startswith("raw_")]
    return staged.where(F.col("status") == "rejected").select("source_file", "line_no", *text, "reason", "landed_at")


def append_rejected(wh: Warehouse, table: str, rejected: DataFrame) -> None:
    """Append rejected rows, but for those that an earlier load stored with the same text and reason.

    A corrected file has the old file's name and line numbers, so these alone do
    not tell its rows apart.
    """
    path = wh.own_location(table)
    if path_exists(wh.spark, path):
        stored = wh.spark.read.parquet(path)
        content = [c for c in rejected.columns if c != "landed_at" and c in stored.columns]
        same = [rejected[c].eqNullSafe(stored[c]) for c in content]
        rejected = rejected.join(stored.select(content), same, "left_anti")
    rejected.write.mode("append").parquet(path, compression=PARQUET_CODEC)


def info_result(staged: DataFrame) -> DataFrame:
    """The per-row outcome of a run-info load."""
    return staged.select("source_file", "line_no", "run_id", "day_id", "status", "reason")


def metrics_result(staged: DataFrame) -> DataFrame:
    """The per-row outcome of a metrics load."""
    return staged.select(
        "source_file", "line_no", "run_id", "day_id", "metric_id", "value", "status", "reason"
    )


def paired_metrics(info: DataFrame, metrics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed metric rows into (read, skipped) by whether their info file landed.

    A metrics file pairs with an info file of the same directory and prefix
    (the base name before ``-sequencing-``).
    """
    info_files = info.select(
        file_directory("source_file").alias("_dir"), file_prefix("source_file").alias("_prefix")
    ).distinct()
    files = metrics.select("source_file").distinct().select(
        F.col("source_file").alias("_file"),
        file_directory("source_file").alias("_dir"),
        file_prefix("source_file").alias("_prefix"),
    )
    # Few files lack their info file, so rows are told apart without a shuffle.
    alone = checkpointed(files.join(info_files, ["_dir", "_prefix"], "left_anti").select("_file"), "unpaired-files")
    sized = broadcast_if_small(alone)
    of_file = F.col("source_file").eqNullSafe(F.col("_file"))
    return metrics.join(sized, of_file, "left_anti"), metrics.join(sized, of_file, "left_semi")


def load_run_folder(wh: Warehouse, info: DataFrame, metrics: DataFrame, info_files: DataFrame | None = None) -> DataFrame:
    """Load a landing of info and metrics files: runs first, then their paired metrics.

    Returns one row per landed row of either kind: ``table_name`` ('info' or
    'metrics'), ``source_file``, ``line_no``, ``status`` and ``reason``.
    Metrics files without an info file are reported as ``skipped``.
    ``info_files`` names all info files (column source_file); by default they are
    those that ``info`` has rows of.
    """
    return folder_result(*load_folder_rows(wh, info, metrics, info_files))


def load_folder_rows(
    wh: Warehouse, info: DataFrame, metrics: DataFrame, info_files: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The folder load, returning its classified info rows, classified metric rows and skipped metric rows."""
    info_staged = load_run_info(wh, info)
    read, skipped = paired_metrics(info if info_files is None else info_files, metrics)
    return info_staged, load_run_metrics(wh, read), skipped


def folder_result(info_staged: DataFrame, metrics_staged: DataFrame, skipped: DataFrame) -> DataFrame:
    cols = ["source_file", "line_no", "status", "reason"]
    return (
        info_staged.select(F.lit("info").alias("table_name"), *cols)
        .unionByName(metrics_staged.select(F.lit("metrics").alias("table_name"), *cols))
        .unionByName(
            skipped.select(
                F.lit("metrics").alias("table_name"),
                "source_file",
                "line_no",
                F.lit("skipped").alias("status"),
                F.lit(None).cast("string").alias("reason"),
            )
        )
    )


def load_report(outcome: DataFrame) -> DataFrame:
    """Per (table, source file): rows read and rows per status (0 when absent)."""
    return outcome.groupBy("table_name", "source_file").agg(
        F.count("*").alias("rows_read"),
        F.count_if(F.col("status") == "inserted").alias("inserted"),
        F.count_if(F.col("status") == "duplicate").alias("duplicates"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
    )


def quarantine(wh: Warehouse) -> DataFrame:
    """Every rejected landed row of both kinds with its raw run id, day and reason."""
    frames = []
    for kind, table in (("info", INFO_QUARANTINE), ("metrics", METRICS_QUARANTINE)):
        if wh.exists(table):
            frames.append(
                wh.table(table).select(
                    F.lit(kind).alias("table_name"),
                    "source_file",
                    "line_no",
                    "run_id",
                    "day_id",
                    "reason",
                    "landed_at",
                )
            )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def retry_rejected(wh: Warehouse) -> DataFrame:
    """Load all quarantined run and metric rows again, against the tables as they now stand.

    Runs go first, so that their metrics find them.  Rows that pass are appended;
    the quarantine then holds only what is still rejected, with its present
    reason.  A retry that was interrupted is completed by running it again.
    Returns table_name, source_file, line_no, status and reason of every row.
    """
    retried = []
    for kind, quarantine_table, load in (
        ("info", INFO_QUARANTINE, _insert_run_info),
        ("metrics", METRICS_QUARANTINE, _insert_run_metrics),
    ):
        if wh.exists(quarantine_table):
            staged = load(wh, wh.table(quarantine_table))
            wh.replace(quarantine_table, rejected_rows(staged))
            retried.append(staged.select(F.lit(kind).alias("table_name"), "source_file", "line_no", "status", "reason"))
    if not retried:
        return wh.spark.createDataFrame([], "table_name string, source_file string, line_no int, status string, reason string")
    return reduce(DataFrame.unionByName, retried)


def insert_if_absent(wh: Warehouse, landed: DataFrame) -> DataFrame:
    """Stored runs after merging typed landed rows: stored rows win, then the first landed row per key.

    Incoming rows are those whose fields all parse and whose required columns
    are present; no reference check.  New rows are appended to the stored runs,
    which never change, and the whole table is returned.  Merging the same
    input again appends nothing.
    """
    text = landed.select("source_file", "line_no", *[blank_to_null(c).alias(c) for c in RUN_TEXT])
    typed = text.select(
        "source_file",
        "line_no",
        *[c for c in RUN_TEXT if c not in ("day_id", "num_cycles", "num_samples")],
        parse_date("day_id").alias("day_id"),
        parse_int("num_cycles").alias("num_cycles"),
        parse_int("num_samples").alias("num_samples"),
        (
            (F.col("day_id").isNotNull() & parse_date("day_id").isNull())
            | (F.col("num_cycles").isNotNull() & parse_int("num_cycles").isNull())
            | (F.col("num_samples").isNotNull() & parse_int("num_samples").isNull())
        ).alias("_bad"),
    )
    ok = typed.where(
        ~F.col("_bad")
        & F.col("run_id").isNotNull()
        & F.col("run_folder").isNotNull()
        & F.col("day_id").isNotNull()
        & F.col("platform_id").isNotNull()
    )
    stored = wh.table("sequencing_run")
    # Stored keys are probed with the landing's keys, not shuffled whole.
    fresh = _flag_hits(ok, stored, ["run_id", "day_id"], "_stored").where(~F.col("_stored"))
    first = fresh.groupBy("run_id", "day_id").agg(
        F.min_by(F.struct(*RUN_TEXT), F.struct("source_file", "line_no")).alias("_r")
    )
    wh.append("sequencing_run", first.select("_r.*"))
    return wh.table("sequencing_run")


def classify_table_rows(wh: Warehouse, table: str, landed: DataFrame, strict: bool = False) -> DataFrame:
    """Classify landed text rows of any warehouse table against its spec.

    The same order as the run loads: casts to the table's types, key and NOT
    NULL columns, key already stored, declared references (a reference to a
    table the warehouse lacks is not checked; dates must lie in the calendar
    when the day table is absent), then first row per key by file and line.
    Columns the table lacks are dropped, or refused when ``strict``; columns
    the landing lacks take their defaults.
    """
    spec = TABLES[table]
    extra = [c for c in landed.columns if c not in spec.columns and c not in LANDING_COLUMNS]
    if strict and extra:
        raise ValueError(f"columns not in {table}: {', '.join(extra)}")
    present = [c for c in spec.columns if c in landed.columns]
    typed = typed_columns(table, present)
    cast_fail = F.lit(False)
    for _, _, fail in typed:
        cast_fail = cast_fail | fail
    landing = [c for c in LANDING_COLUMNS if c in landed.columns]
    values = {name: val for name, val, _ in typed}
    cols = []
    for f in spec.schema.fields:
        if f.name in values:
            cols.append(values[f.name].cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(spec.defaults.get(f.name)).cast(f.dataType).alias(f.name))
    rows = landed.select(
        *landing,
        *[F.col(c).alias(f"raw_{c}") for c in present],
        *cols,
        cast_fail.alias("_cast"),
    )
    key = list(spec.key)
    null_fail = F.lit(False)
    for c in spec.required:
        null_fail = null_fail | F.col(c).isNull()
    if wh.exists(table):
        rows = _flag_hits(rows, wh.table(table), key, "_stored")
    else:
        rows = rows.withColumn("_stored", F.lit(False))
    fk_fail = F.lit(False)
    for i, fk in enumerate(spec.foreign_keys):
        flag = f"_ref{i}"
        if wh.exists(fk.ref_table):
            ref = wh.table(fk.ref_table).select(
                *[F.col(r).alias(c) for c, r in zip(fk.columns, fk.ref_columns)]
            )
            rows = _flag_hits(rows, ref, list(fk.columns), flag)
            present_ref = F.lit(True)
            for c in fk.columns:
                present_ref = present_ref & F.col(c).isNotNull()
            fk_fail = fk_fail | (present_ref & ~F.col(flag))
        elif fk.ref_table == "sequencing_platforms":
            fk_fail = fk_fail | ~F.coalesce(F.col(fk.columns[0]).isin(*PLATFORM_IDS), F.lit(True))
        elif fk.ref_table == "day":
            fk_fail = fk_fail | ~F.coalesce(in_calendar(F.col(fk.columns[0])), F.lit(True))
    args = (F.col("_cast"), null_fail, F.col("_stored"), fk_fail)
    classified = rows.withColumn("status", _status(*args)).withColumn("reason", _reason(*args))
    classified = _first_wins(classified, key)
    return classified.drop("_cast", "_stored", *[c for c in classified.columns if c.startswith("_ref")])


def load_table(wh: Warehouse, table: str, landed: DataFrame, strict: bool = False) -> DataFrame:
    """Validated, idempotent load of landed text rows into any warehouse table.

    Inserted rows are appended typed; rejected rows go with their raw text and
    reason to ``rejected_<table>``.  Returns ``source_file``, ``line_no``,
    ``status`` and ``reason`` of every landed row.
    """
    spec = TABLES[table]
    staged = _stage(wh, classify_table_rows(wh, table, landed, strict), f"load-{table}")
    wh.append(table, staged.where(F.col("status") == "inserted").select(*spec.columns))
    raw = [c[len("raw_"):] for c in staged.columns if c.startswith("raw_")]
    rejected = staged.where(F.col("status") == "rejected").select(
        "source_file", "line_no", *[F.col(f"raw_{c}").alias(c) for c in raw], "reason"
    )
    append_rejected(wh, f"rejected_{table}", rejected)
    return staged.select("source_file", "line_no", "status", "reason")
