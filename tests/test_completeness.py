"""The number of metrics that a run lacks."""

import datetime as dt
import re

from pyspark.sql import functions as F

from runqc.operators.quality import metric_completeness
from runqc.schema import TABLES
from runqc.warehouse import Warehouse


def test_runs_with_many_metrics_are_counted_without_grouping_by_metric(spark, scratch):
    wh, day = Warehouse(spark, scratch), F.lit(dt.date(2026, 1, 2))

    def create(table, rows, **values):
        wh.create(table, rows.select(*[values.get(c, F.lit(None)).alias(c) for c in TABLES[table].columns]))

    metric = F.format_string("M%03d", "id")
    own = F.when(F.col("id") % 2 == 0, F.lit("ILLUMINA"))
    create("qc_metric_definitions", spark.range(140), metric_id=metric, metric_name=metric, scope=F.lit("run"),
           value_type=F.lit("number"), platform_id=own)
    platform = F.when(F.col("id") == 0, F.lit("ILLUMINA")).otherwise(F.lit("THERMOFISHER"))
    create("sequencing_run", spark.range(3), run_id=F.format_string("R%s", "id"), run_folder=F.lit("f"), day_id=day, platform_id=platform)
    # Run 0 has all metrics but the last ten, run 1 those from 60 to 69, and run 2 none.
    values = spark.range(130).withColumn("run", F.lit("R0")).union(spark.range(60, 70).withColumn("run", F.lit("R1")))
    create("sequencing_qc_metrics", values, run_id=F.col("run"), day_id=day, metric_id=metric, value_number=F.lit(1.5))
    found = metric_completeness(wh)
    assert {r.run_id: (r.expected, r.present, r.missing) for r in found.collect()} == {
        "R0": (130, 130, 0), "R1": (65, 5, 60), "R2": (65, 0, 65),
    }
    assert not re.search(r"keys=\[[^\]]*metric_id", found._jdf.queryExecution().executedPlan().toString())
