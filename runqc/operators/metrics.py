"""Long-format metric values, their labels and the wide pivot.

Metrics stay long (one row per run, day and metric) through every join and
aggregate; the wide form is produced last, and only for the labels that
actually carry values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runqc.functions import metric_column_name, metric_label, numeric_value
from runqc.schema import PLATFORM_IDS
from runqc.warehouse import Warehouse
from runqc.operators.views import protocol_runs

METRIC_LABELS_SQL = """
SELECT metric_id,
       CASE coalesce(metric_name, metric_id)
         WHEN 'cluster_density' THEN 'Cluster Density (K/mm²)'
         WHEN 'cluster_pf' THEN '% PF Clusters'
         WHEN 'q30' THEN '% Q30 Reads'
         WHEN 'yield' THEN 'Yield (Gb)'
         WHEN 'percent_phix_aligned' THEN '% PhiX Aligned'
         WHEN 'total_reads' THEN 'Total Reads'
         WHEN 'mean_read_length' THEN 'Mean Read Length (bp)'
         WHEN 'q20_bases_pct' THEN '% Bases ≥ Q20'
         WHEN 'loading_pct' THEN 'Loading %'
         WHEN 'throughput_mb' THEN 'Throughput (Mb)'
         ELSE coalesce(metric_name, metric_id) END AS metric_label,
       platform_id, unit
FROM qc_metric_definitions
"""

# Label of every stored metric row, and its lowest-id non-missing value per
# (run, day, label); shared by the oracle queries of the metric reports.
METRIC_VALUES_SQL = f"""
WITH labels AS ({METRIC_LABELS_SQL}),
labelled AS (
  SELECT m.run_id, m.day_id, m.metric_id,
         CASE WHEN isnan(m.value_number) THEN NULL ELSE m.value_number END AS value,
         coalesce(l.metric_label, m.metric_id) AS metric_label
  FROM sequencing_qc_metrics m LEFT JOIN labels l USING (metric_id)
)
SELECT run_id, day_id, metric_label, arg_min(value, metric_id) AS value
FROM labelled WHERE value IS NOT NULL
GROUP BY run_id, day_id, metric_label
"""

METRIC_PLATFORM_LOOKUP_SQL = f"""
WITH labels AS ({METRIC_LABELS_SQL}),
ids AS (
  SELECT DISTINCT m.metric_id, coalesce(l.metric_label, m.metric_id) AS metric_label, l.platform_id
  FROM sequencing_qc_metrics m LEFT JOIN labels l USING (metric_id)
)
SELECT metric_label, arg_min(platform_id, metric_id) AS platform_id
FROM (SELECT metric_label, metric_id, platform_id,
             row_number() OVER (PARTITION BY metric_label ORDER BY metric_id) AS rn FROM ids)
WHERE rn = 1 GROUP BY metric_label
"""

APPLICABLE_METRICS_SQL = f"""
WITH lookup AS ({METRIC_PLATFORM_LOOKUP_SQL}),
qualified AS (SELECT DISTINCT metric_label FROM ({METRIC_VALUES_SQL}))
SELECT p.platform_id, q.metric_label
FROM (VALUES ('ILLUMINA'), ('THERMOFISHER')) p(platform_id)
JOIN lookup l ON l.platform_id IS NULL OR l.platform_id = p.platform_id
JOIN qualified q ON q.metric_label = l.metric_label
"""

METRICS_WITH_DEFINITIONS_SQL = """
SELECT m.run_id, m.day_id, m.metric_id, m.value_number, d.metric_name, d.unit,
       d.platform_id AS metric_platform_id
FROM sequencing_qc_metrics m LEFT JOIN qc_metric_definitions d USING (metric_id)
"""


# Safe pivot column name of a label, in DuckDB.
_COLUMN_NAME_SQL = """'m_' || trim(regexp_replace(replace(replace(lower({c}), '%', ' pct '), '≥', ' ge '),
                                   '[^a-z0-9]+', '_', 'g'), '_')"""

PIVOT_METRICS_SQL = f"""
WITH labels AS ({METRIC_LABELS_SQL}),
labelled AS (
  SELECT m.run_id, m.day_id, m.metric_id,
         CASE WHEN isnan(m.value_number) THEN NULL ELSE m.value_number END AS value,
         {_COLUMN_NAME_SQL.format(c="coalesce(l.metric_label, m.metric_id)")} AS metric_column
  FROM sequencing_qc_metrics m LEFT JOIN labels l USING (metric_id)
),
vals AS (
  SELECT run_id, day_id, metric_column, arg_min(value, metric_id) AS value
  FROM labelled WHERE value IS NOT NULL GROUP BY ALL
)
PIVOT vals ON metric_column USING max(value) GROUP BY run_id, day_id
"""


def metric_labels(wh: Warehouse, mapping: dict | None = None) -> DataFrame:
    """Display label of every metric definition (name, else id, through the display map)."""
    return wh.table("qc_metric_definitions").select(
        "metric_id",
        metric_label("metric_name", "metric_id", mapping).alias("metric_label"),
        "platform_id",
        "unit",
    )


# Largest number of distinct metric ids kept on the driver as a lookup list.
MAX_METRIC_IDS = 10_000


def _label_dimension(wh: Warehouse, mapping: dict | None = None) -> DataFrame:
    """metric_id -> label, platform and unit, from the size-checked definitions dimension."""
    return wh.dim("qc_metric_definitions").select(
        "metric_id",
        metric_label("metric_name", "metric_id", mapping).alias("_label"),
        F.col("platform_id").alias("metric_platform_id"),
        "unit",
    )


def labelled_metrics(wh: Warehouse, metrics: DataFrame | None = None, mapping: dict | None = None) -> DataFrame:
    """Metric rows with ``metric_label``, ``metric_platform_id`` and ``unit``.

    An undefined metric is labelled by its id.  ``value`` is the stored value
    with NaN read as missing; ``value_number`` is kept as stored.
    """
    metrics = wh.table("sequencing_qc_metrics") if metrics is None else metrics
    return (
        metrics.join(_label_dimension(wh, mapping), "metric_id", "left")
        .withColumn("metric_label", F.coalesce("_label", "metric_id"))
        .withColumn("value", numeric_value("value_number"))
        .drop("_label")
    )


def _metric_id_table(wh: Warehouse, mapping: dict | None = None) -> tuple[DataFrame, list | None]:
    """The per-metric-id table, and its rows when they are few enough to keep on the driver.

    A pinned warehouse reads them once per mapping and keeps them with itself.
    """
    kept = {} if wh.lookups is None else wh.lookups
    key = ("metric ids", None if mapping is None else tuple(sorted(mapping.items())))
    if key in kept:
        rows, schema = kept[key]
        return wh.spark.createDataFrame(rows, schema), rows
    ids = (
        wh.table("sequencing_qc_metrics")
        .groupBy("metric_id")
        .agg(F.max(numeric_value("value_number").isNotNull()).alias("has_value"))
    )
    labelled = (
        ids.join(_label_dimension(wh, mapping), "metric_id", "left")
        .withColumn("metric_label", F.coalesce("_label", "metric_id"))
        .drop("_label")
    )
    # Metric ids form a dimension: past MAX_METRIC_IDS they stay distributed.
    rows = labelled.limit(MAX_METRIC_IDS + 1).collect()
    if len(rows) > MAX_METRIC_IDS:
        return labelled, None
    kept[key] = (rows, labelled.schema)
    return wh.spark.createDataFrame(rows, labelled.schema), rows


def metric_ids(wh: Warehouse, mapping: dict | None = None) -> DataFrame:
    """Every metric id found among stored rows, with its label, platform and whether it has a value.

    One scan of the metric id and value columns, aggregated per id before
    the shuffle, so the result is as small as the number of metric ids.
    """
    return _metric_id_table(wh, mapping)[0]


def shared_metric_ids(wh: Warehouse, key: str = "metric_label", mapping: dict | None = None) -> list[str]:
    """Metric ids whose label (or pivot column name) is carried by another stored metric id too.

    Only rows of these ids need a per-(run, day) choice of the lowest metric
    id; the list is as short as the number of metric ids and is all that
    reaches the driver.  ``None`` when there are more than ``MAX_METRIC_IDS``.
    """
    ids = metric_ids(wh, mapping)
    if key == "metric_column":
        ids = ids.withColumn("metric_column", metric_column_name("metric_label"))
    shared = ids.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    found = ids.join(shared, key, "left_semi").select("metric_id").limit(MAX_METRIC_IDS + 1).collect()
    if len(found) > MAX_METRIC_IDS:
        return None
    return sorted(r[0] for r in found)


def metric_values(
    wh: Warehouse,
    metrics: DataFrame | None = None,
    key: str = "metric_label",
    mapping: dict | None = None,
) -> DataFrame:
    """One value per (run_id, day_id, label): that of its lowest metric id with a value.

    Missing and NaN values are skipped first, so a label shared by two metric
    ids falls back to the other id when the lower one is empty.  ``key`` may
    be ``metric_label`` or ``metric_column`` (the safe pivot column name).

    Only rows of metric ids whose label is shared with another id are
    aggregated; all other rows already are one per (run, day, label) and
    stream through without a shuffle.
    """
    rows = labelled_metrics(wh, metrics, mapping).where(F.col("value").isNotNull())
    if key == "metric_column":
        rows = rows.withColumn("metric_column", metric_column_name("metric_label"))
    shared = shared_metric_ids(wh, key, mapping)
    if shared is None:
        # Too many shared ids to list: choose per (run, day, label) for all rows.
        return rows.groupBy("run_id", "day_id", key).agg(F.min_by("value", "metric_id").alias("value"))
    # A filter on metric_id reaches the Parquet scan of the facts.
    is_shared = F.col("metric_id").isin(*shared) if shared else F.lit(False)
    single = rows.where(~is_shared).select("run_id", "day_id", key, "value")
    if not shared:
        return single
    collapsed = (
        rows.where(is_shared)
        .groupBy("run_id", "day_id", key)
        .agg(F.min_by("value", "metric_id").alias("value"))
    )
    return single.unionByName(collapsed)


def metric_platform_lookup(wh: Warehouse, mapping: dict | None = None) -> DataFrame:
    """One platform per label found among stored metric rows.

    The platform is the definition platform of the label's lowest metric id;
    NULL when that definition is shared by all platforms or missing.
    """
    return metric_ids(wh, mapping).groupBy("metric_label").agg(
        F.min_by("metric_platform_id", "metric_id").alias("platform_id")
    )


def qualified_labels(wh: Warehouse, mapping: dict | None = None) -> DataFrame:
    """Labels with at least one non-missing stored value, and their platform."""
    return (
        metric_ids(wh, mapping)
        .groupBy("metric_label")
        .agg(
            F.min_by("metric_platform_id", "metric_id").alias("platform_id"),
            F.max("has_value").alias("_has"),
        )
        .where(F.col("_has"))
        .drop("_has")
    )


def applicable_metrics(wh: Warehouse, platforms=PLATFORM_IDS, mapping: dict | None = None) -> DataFrame:
    """Per platform, the labels with a value that belong to it or to all platforms."""
    plats = F.broadcast(wh.spark.createDataFrame([(p,) for p in platforms], "platform_id string"))
    labels = qualified_labels(wh, mapping).withColumnRenamed("platform_id", "label_platform")
    return labels.join(
        plats,
        F.col("label_platform").isNull() | (F.col("label_platform") == F.col("platform_id")),
        "inner",
    ).select("platform_id", "metric_label")


def pivot_columns(wh: Warehouse) -> list[str]:
    """Sorted pivot column names of the labels that have a value somewhere.

    Only this short list reaches the driver.
    """
    labels = qualified_labels(wh).select(metric_column_name("metric_label").alias("c")).distinct()
    return sorted(r[0] for r in labels.collect())


def pivot_metrics(wh: Warehouse, columns: list[str] | None = None) -> DataFrame:
    """Long metric rows to one wide row per (run_id, day_id), one column per label.

    Column names come from :func:`metric_column_name`; when two labels share a
    column name the lowest metric id with a value wins.  Rows and columns with
    no value anywhere are left out.

    One scan and one hash aggregation keyed by (run_id, day_id), partially
    aggregated before its shuffle: each metric id carries its rank in binary
    order (from the small per-id table), and each column keeps the value of
    its lowest-ranked id, so no string ordering enters the aggregate.
    """
    columns = pivot_columns(wh) if columns is None else columns
    ids, listed = _metric_id_table(wh)
    facts = (
        wh.table("sequencing_qc_metrics")
        .select("run_id", "day_id", "metric_id", numeric_value("value_number").alias("value"))
        .where(F.col("value").isNotNull())
    )
    if listed is None:
        # More metric ids than the driver keeps: order by the id text itself.
        rows = facts.join(ids.select("metric_id", metric_column_name("metric_label").alias("_col")), "metric_id")
        order = F.col("metric_id")
    else:
        ranks = {mid: i for i, mid in enumerate(sorted(r["metric_id"] for r in listed))}
        ranked = wh.spark.createDataFrame(
            [(r["metric_id"], r["metric_label"], ranks[r["metric_id"]]) for r in listed],
            "metric_id string, metric_label string, _rank int",
        ).select("metric_id", metric_column_name("metric_label").alias("_col"), "_rank")
        rows = facts.join(F.broadcast(ranked), "metric_id", "inner")
        order = F.col("_rank")
    aggs = [F.min_by("value", F.when(F.col("_col") == F.lit(c), order)).alias(c) for c in columns]
    return rows.groupBy("run_id", "day_id").agg(*aggs)


def runs_with_metrics(wh: Warehouse, columns: list[str] | None = None) -> DataFrame:
    """Protocol runs with their wide metric columns; runs without metrics keep NULLs."""
    wide = pivot_metrics(wh, columns)
    runs = protocol_runs(wh).select(
        "run_id",
        "day_id",
        "run_description",
        "instrument_model",
        "instrument_name",
        "flowcell_name",
        "reagent_kit_name",
        "platform_id",
        "num_cycles",
        "num_samples",
    )
    return runs.join(wide, ["run_id", "day_id"], "left")
