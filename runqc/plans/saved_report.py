"""The protocol report kept as additive sums, and brought up to date from newly loaded rows.

The report of :func:`runqc.operators.protocols.chemistry_metric_means` needs a
pass over all stored metrics.  Saved as sums and counts, it can be refreshed
from what was added since: stored tables only ever gain files, and the saved
sums remember which files they cover.

A loaded metric row can change the value of a run that was counted already, when
its metric id is lower than that of the value so far.  So the values of every
run that the new rows touch are summed twice, without and with the new rows, and
the difference is added.  Stored metrics are read for that within the touched
days only, and just the touched runs' rows go on to the sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runqc.operators.key_filter import semi_join_few
from runqc.operators.metrics import labelled_metrics, metric_labels, metric_values
from runqc.operators.views import protocol_runs
from runqc.schema import TABLES
from runqc.session import checkpointed
from runqc.warehouse import Warehouse

REPORT, SUMS = "protocol_report", "protocol_report_sums"

GROUP = ["run_description", "flowcell_name", "reagent_kit_name"]
RUN = ["run_id", "day_id"]
FACTS = ("sequencing_run", "sequencing_qc_metrics")


def _entries(part: str, df: DataFrame, name: str | None, n, total=None) -> DataFrame:
    """Rows of the saved sums: the part they belong to, a group, a name, a sum and a count."""
    keys = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in GROUP]
    name_column = F.col(name) if name else F.lit(None).cast("string")
    total = F.lit(None) if total is None else total
    rows = df.select(
        F.lit(part).alias("part"), *keys, name_column.alias("name"), total.cast("double").alias("total"), n.cast("long").alias("n")
    )
    return _summed(rows)


def _summed(entries: DataFrame) -> DataFrame:
    return entries.groupBy("part", *GROUP, "name").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def _run_entries(wh: Warehouse, runs: DataFrame) -> DataFrame:
    runs = protocol_runs(wh, runs).where("run_description IS NOT NULL")
    grouped = runs.where("flowcell_name IS NOT NULL AND reagent_kit_name IS NOT NULL")
    platforms = _entries("platform", runs.select("run_description", "platform_id"), "platform_id", F.lit(1))
    return _entries("runs", grouped, None, F.lit(1)).unionByName(platforms)


def _value_entries(wh: Warehouse, runs: DataFrame, values: DataFrame, sign: int = 1) -> DataFrame:
    complete = " AND ".join(f"{c} IS NOT NULL" for c in GROUP)
    joined = protocol_runs(wh, runs).where(complete).select(*RUN, *GROUP).join(values, RUN)
    return _entries("value", joined, "metric_label", F.lit(sign), sign * F.col("value"))


def _metric_id_entries(metrics: DataFrame) -> DataFrame:
    has_value = F.col("value_number").isNotNull() & ~F.isnan("value_number")
    return _entries("metric", metrics, "metric_id", has_value.cast("int"))


def _file_entries(wh: Warehouse, files: dict[str, list[str]]) -> DataFrame:
    rows = [(f"file of {table}", path) for table, paths in files.items() for path in paths]
    listed = wh.spark.createDataFrame(rows, "part string, path string")
    parts = [_entries(f"file of {t}", listed.where(F.col("part") == f"file of {t}"), "path", F.lit(1)) for t in FACTS]
    return reduce(DataFrame.unionByName, parts)


def _publish(wh: Warehouse, entries: DataFrame) -> DataFrame:
    """Save the sums, then the report made from them; an interrupted refresh is completed by the next."""
    wh.replace(SUMS, _summed(entries).where("part <> 'value' OR n > 0"))
    wh.replace(REPORT, _report(wh, wh.table(SUMS)))
    return wh.table(REPORT)


def _report(wh: Warehouse, sums: DataFrame) -> DataFrame:
    def part(name: str) -> DataFrame:
        return sums.where(F.col("part") == name)

    definitions = metric_labels(wh).withColumnRenamed("platform_id", "label_platform")
    labels = (
        part("metric")
        .select(F.col("name").alias("metric_id"), "n")
        .join(definitions, "metric_id", "left")
        .groupBy(F.coalesce("metric_label", "metric_id").alias("metric_label"))
        .agg(F.min_by("label_platform", "metric_id").alias("label_platform"), F.sum("n").alias("n"))
        .where("n > 0")
    )
    platforms = part("platform").select("run_description", F.col("name").alias("platform_id"))
    applicable = platforms.join(labels, F.expr("label_platform IS NULL OR label_platform = platform_id"))
    applicable = applicable.select("run_description", "metric_label").distinct()
    means = part("value").select(*GROUP, F.col("name").alias("metric_label"), (F.col("total") / F.col("n")).alias("mean_value"))
    groups = part("runs").select(*GROUP, F.col("n").alias("run_rows"))
    found = groups.join(applicable, "run_description").join(means, [*GROUP, "metric_label"], "left")
    return found.select(*GROUP, "metric_label", "mean_value", "run_rows")


def save_protocol_report(wh: Warehouse) -> DataFrame:
    """Compute the report from all stored rows and save it with its sums."""
    wh = wh.pinned()
    runs, metrics = (wh.table(name) for name in FACTS)
    files = _file_entries(wh, {name: wh.table(name).inputFiles() for name in FACTS})
    entries = _run_entries(wh, runs).unionByName(_value_entries(wh, runs, metric_values(wh)))
    return _publish(wh, entries.unionByName(_metric_id_entries(metrics)).unionByName(files))


def refresh_protocol_report(wh: Warehouse) -> DataFrame:
    """Bring the saved report up to date with the rows stored since, and return it.

    The result equals the report computed anew.  Without new rows nothing changes.
    It is computed anew when a table was replaced, as corrections do.
    Instruments, chemistries and definitions of rows that are summed already must
    not have changed; loads only add to them.
    """
    wh = wh.pinned()
    sums = wh.table(SUMS)
    old, new, files = {}, {}, {}
    for name in FACTS:
        covered = {r.name for r in sums.where(F.col("part") == f"file of {name}").select("name").collect()}
        stored_files = wh.table(name).inputFiles()
        if not covered.issubset(stored_files):
            return save_protocol_report(wh)
        files[name] = [path for path in stored_files if path not in covered]
        old[name], new[name] = (
            wh.spark.read.schema(TABLES[name].schema).parquet(*paths) if paths else wh.empty(name)
            for paths in (sorted(covered), files[name])
        )
    runs, metrics = (checkpointed(new[name], "new-rows") for name in FACTS)
    touched = checkpointed(runs.select(*RUN).union(metrics.select(*RUN)).distinct(), "touched-runs")
    first, last = touched.agg(F.min("day_id"), F.max("day_id")).first()
    if first is None:
        return _publish(wh, sums)

    def stored(name: str) -> DataFrame:
        return semi_join_few(old[name].where(F.col("day_id").between(first, last)), touched, RUN)

    def values(rows: DataFrame) -> DataFrame:
        present = labelled_metrics(wh, rows).where("value IS NOT NULL")
        return present.groupBy(*RUN, "metric_label").agg(F.min_by("value", "metric_id").alias("value"))

    runs_before, metrics_before = (checkpointed(stored(name), "touched-rows") for name in FACTS)
    changes = [
        _run_entries(wh, runs),
        _value_entries(wh, runs_before, values(metrics_before), -1),
        _value_entries(wh, runs_before.unionByName(runs), values(metrics_before.unionByName(metrics))),
        _metric_id_entries(metrics),
        _file_entries(wh, files),
    ]
    return _publish(wh, reduce(DataFrame.unionByName, changes, sums))
