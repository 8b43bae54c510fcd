"""Legacy sequencer history: the older wide QC table per instrument model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runqc.functions import numeric_value
from runqc.operators.metrics import metric_values
from runqc.operators.ranking import row_positions
from runqc.operators.views import sequencer_history as _history
from runqc.warehouse import Warehouse

DEFAULT_MODEL = "Helix 6000"

# Identifier columns of the legacy table that cannot be charted as a measure.
LEGACY_IDENTIFIERS = ("run_id", "day_id", "instrument_id", "sequencing_chemistry_id", "instrument_model")

SEQUENCER_HISTORY_SQL_TEMPLATE = """
SELECT q.run_id, q.day_id, i.instrument_name, r.run_description, q.flowcell_part_number,
       q.reagent_kit_part_number, q.q30, q.yield_gb
FROM sequencing_qc q
JOIN sequencing_chemistry c USING (sequencing_chemistry_id)
JOIN instruments i USING (instrument_id)
JOIN runs r USING (run_id)
WHERE c.instrument_model = '{model}'
"""

CHEMISTRY_RUN_COUNTS_SQL_TEMPLATE = """
SELECT flowcell_part_number, reagent_kit_part_number, count(*) AS runs
FROM ({history})
WHERE flowcell_part_number IS NOT NULL AND reagent_kit_part_number IS NOT NULL
GROUP BY ALL
"""

SEQUENCER_TREND_SQL_TEMPLATE = """
SELECT flowcell_part_number || ' / ' || reagent_kit_part_number AS series,
       row_number() OVER (PARTITION BY flowcell_part_number, reagent_kit_part_number
                          ORDER BY day_id, run_id) AS seq,
       run_id, day_id, instrument_name AS tag, q30 AS value
FROM ({history})
WHERE flowcell_part_number IS NOT NULL AND reagent_kit_part_number IS NOT NULL AND q30 IS NOT NULL
"""

# Measures that the sequencer page offers.
MEASURES = ("num_cycles", "num_samples", "q30", "yield_gb")

SEQUENCER_SERIES_SQL = """
WITH points AS (
  SELECT c.instrument_model, q.flowcell_part_number, q.reagent_kit_part_number, q.run_id, q.day_id,
         i.instrument_name, r.run_description, u.measure, u.value
  FROM sequencing_qc q
  JOIN sequencing_chemistry c USING (sequencing_chemistry_id)
  JOIN instruments i USING (instrument_id)
  JOIN runs r USING (run_id),
  LATERAL (VALUES ('num_cycles', CAST(q.num_cycles AS DOUBLE)), ('num_samples', CAST(q.num_samples AS DOUBLE)),
                  ('q30', q.q30), ('yield_gb', q.yield_gb)) u(measure, value)
)
SELECT *, row_number() OVER (PARTITION BY instrument_model, flowcell_part_number, reagent_kit_part_number, measure
                             ORDER BY day_id, run_id) AS seq
FROM points
WHERE instrument_model IS NOT NULL AND flowcell_part_number IS NOT NULL AND reagent_kit_part_number IS NOT NULL
  AND value IS NOT NULL AND NOT isnan(value)
"""

YIELD_HISTORY_SQL = """
WITH wide AS (
  SELECT run_id, day_id,
         max(CASE WHEN metric_label = '% Q30 Reads' THEN value END) AS q30,
         max(CASE WHEN metric_label = 'Yield (Gb)' THEN value END) AS yield_gb
  FROM ({values}) WHERE metric_label IN ('% Q30 Reads', 'Yield (Gb)')
  GROUP BY run_id, day_id
),
cur AS (
  SELECT r.day_id, r.platform_id, w.q30, w.yield_gb
  FROM sequencing_run r JOIN wide w USING (run_id, day_id)
),
allrows AS (
  SELECT day_id, platform_id, 'current' AS source, q30, yield_gb FROM cur
  UNION ALL
  SELECT day_id, 'ILLUMINA', 'legacy', q30, yield_gb FROM sequencing_qc
  WHERE q30 IS NOT NULL AND NOT isnan(q30) OR yield_gb IS NOT NULL AND NOT isnan(yield_gb)
)
SELECT CAST(date_trunc('month', day_id) AS DATE) AS month, platform_id, source,
       avg(CASE WHEN isnan(q30) THEN NULL ELSE q30 END) AS mean_q30,
       avg(CASE WHEN isnan(yield_gb) THEN NULL ELSE yield_gb END) AS mean_yield,
       count(*) AS runs
FROM allrows GROUP BY ALL
"""


def sequencer_history(wh: Warehouse, model: str = DEFAULT_MODEL) -> DataFrame:
    """Legacy QC of one instrument model with instrument name and protocol, oldest first."""
    return _history(wh, model).orderBy("day_id", "run_id").select(
        "run_id",
        "day_id",
        "instrument_name",
        "run_description",
        "flowcell_part_number",
        "reagent_kit_part_number",
        "q30",
        "yield_gb",
    )


def chemistry_run_counts(wh: Warehouse, model: str = DEFAULT_MODEL) -> DataFrame:
    """Legacy run rows per (flowcell, reagent kit) part-number pair of one model."""
    return (
        _history(wh, model)
        .where(F.col("flowcell_part_number").isNotNull() & F.col("reagent_kit_part_number").isNotNull())
        .groupBy("flowcell_part_number", "reagent_kit_part_number")
        .agg(F.count("*").alias("runs"))
    )


def sequencer_trend(
    wh: Warehouse,
    model: str = DEFAULT_MODEL,
    measure: str = "q30",
    color_by: str = "instrument_name",
) -> DataFrame:
    """Day-ordered series of one legacy measure per part-number pair.

    ``measure`` is any legacy column but the identifiers; ``color_by`` tags
    each point with ``instrument_name`` or ``run_description``.  ``seq``
    numbers a series' points by day then run id with a parallel sort, so one
    long series is not funnelled through a single task.
    """
    hist = _history(wh, model)
    if measure in LEGACY_IDENTIFIERS or measure not in hist.columns:
        raise ValueError(f"{measure!r} is not a legacy measure")
    if color_by not in ("instrument_name", "run_description"):
        raise ValueError("color_by must be instrument_name or run_description")
    points = hist.where(
        F.col("flowcell_part_number").isNotNull()
        & F.col("reagent_kit_part_number").isNotNull()
        & F.col(measure).isNotNull()
    ).select(
        F.concat("flowcell_part_number", F.lit(" / "), "reagent_kit_part_number").alias("series"),
        "run_id",
        "day_id",
        F.col(color_by).alias("tag"),
        F.col(measure).cast("double").alias("value"),
    )
    return row_positions(points, ["day_id", "run_id"], ["series"], "seq").select(
        "series", "seq", "run_id", "day_id", "tag", "value"
    )


def chemistry_run_counts_all(wh: Warehouse) -> DataFrame:
    """Legacy run rows per instrument model and part-number pair."""
    series = ["instrument_model", "flowcell_part_number", "reagent_kit_part_number"]
    return _history(wh).dropna(subset=series).groupBy(*series).agg(F.count("*").alias("runs"))


def sequencer_series(wh: Warehouse) -> DataFrame:
    """The points of every measure's series, for all models and part-number pairs at once.

    A plot of one model and measure is a selection of these rows; it can be
    coloured by ``instrument_name`` or ``run_description``, which may be NULL.
    ``seq`` numbers a series from 1 by day then run id, with a parallel sort.
    """
    series = ["instrument_model", "flowcell_part_number", "reagent_kit_part_number", "measure"]
    names = ["run_id", "day_id", "instrument_name", "run_description"]
    history = _history(wh).dropna(subset=series[:3]).select(*series[:3], *names, *[numeric_value(m).alias(m) for m in MEASURES])
    points = history.unpivot([*series[:3], *names], list(MEASURES), "measure", "value").where("value IS NOT NULL")
    return row_positions(points, ["day_id", "run_id"], series, "seq").select(*series, "seq", *names, "value")


def yield_history(wh: Warehouse) -> DataFrame:
    """Monthly Q30 and yield per platform, legacy wide rows beside current long metrics."""
    values = metric_values(wh).where(F.col("metric_label").isin("% Q30 Reads", "Yield (Gb)"))
    wide = values.groupBy("run_id", "day_id").agg(
        F.max(F.when(F.col("metric_label") == "% Q30 Reads", F.col("value"))).alias("q30"),
        F.max(F.when(F.col("metric_label") == "Yield (Gb)", F.col("value"))).alias("yield_gb"),
    )
    current = (
        wh.table("sequencing_run")
        .select("run_id", "day_id", "platform_id")
        .join(wide, ["run_id", "day_id"], "inner")
        .select("day_id", "platform_id", F.lit("current").alias("source"), "q30", "yield_gb")
    )
    legacy = (
        wh.table("sequencing_qc")
        .select(
            "day_id",
            F.lit("ILLUMINA").alias("platform_id"),
            F.lit("legacy").alias("source"),
            numeric_value("q30").alias("q30"),
            numeric_value("yield_gb").alias("yield_gb"),
        )
        .where(F.col("q30").isNotNull() | F.col("yield_gb").isNotNull())
    )
    return (
        current.unionByName(legacy)
        .groupBy(F.trunc("day_id", "month").alias("month"), "platform_id", "source")
        .agg(
            F.avg("q30").alias("mean_q30"),
            F.avg("yield_gb").alias("mean_yield"),
            F.count("*").alias("runs"),
        )
    )
