"""Metric means of every selection that the report pages offer, in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runqc.functions import chemistry_label
from runqc.operators.metrics import METRIC_VALUES_SQL, metric_values
from runqc.operators.protocols import PROTOCOL_RUNS_SQL
from runqc.operators.views import protocol_runs
from runqc.warehouse import Warehouse

CHOICES = ["year", "platform_id", "run_description", "instrument_model", "chemistry_label"]

SELECTION_CUBE_SQL = f"""
WITH pr AS (
  SELECT run_id, day_id, CAST(year(day_id) AS INT) AS year, platform_id, run_description, instrument_model,
         flowcell_name || ' + ' || reagent_kit_name AS chemistry_label
  FROM ({PROTOCOL_RUNS_SQL})
)
SELECT {", ".join(CHOICES)}, metric_label, count(DISTINCT run_id) AS runs, count(*) AS "values", avg(value) AS mean_value
FROM pr JOIN ({METRIC_VALUES_SQL}) USING (run_id, day_id)
GROUP BY CUBE ({", ".join(CHOICES)}), metric_label
HAVING metric_label IS NOT NULL AND {" AND ".join(f"(grouping({c}) = 1 OR {c} IS NOT NULL)" for c in CHOICES)}
"""


def selection_cube(wh: Warehouse) -> DataFrame:
    """Runs, values and mean of each metric label for every selection of the five choices.

    A selection fixes any of them to a value; NULL means that a choice is not
    fixed.  A run that lacks a value counts only where that choice is not fixed.

    The values are summed once per combination of all five choices, and those few
    sums are spread over the 32 sets of fixed choices.  Distinct run ids don't add
    up when an id is used on several days.  Only such ids, few of all, are spread
    one by one and counted exactly.
    """
    runs = protocol_runs(wh).select(
        "run_id", "day_id", F.year("day_id").alias("year"), *CHOICES[1:4], chemistry_label().alias("chemistry_label")
    )
    reused = runs.groupBy("run_id").agg((F.count("*") > 1).alias("reused"))
    values = runs.join(reused, "run_id").join(metric_values(wh), ["run_id", "day_id"])

    def spread(rows: DataFrame) -> DataFrame:
        sets = rows.withColumn("fixed", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(CHOICES) - 1))))
        fixed = {c: F.col("fixed").bitwiseAND(1 << i) != 0 for i, c in enumerate(CHOICES)}
        for choice, is_fixed in fixed.items():
            sets = sets.where(~is_fixed | F.col(choice).isNotNull())
        return sets.withColumns({c: F.when(is_fixed, F.col(c)) for c, is_fixed in fixed.items()}).drop("fixed")

    keys = [*CHOICES, "metric_label"]
    sums = values.groupBy(*keys).agg(
        F.count_if(~F.col("reused")).alias("runs"), F.count("*").alias("values"), F.sum("value").alias("total")
    )
    several = spread(values.where("reused").select(*keys, "run_id").distinct()).distinct()
    counted = several.groupBy(*keys).agg(F.count("*").alias("runs"))
    nothing = {"values": F.lit(0).cast("long"), "total": F.lit(0.0)}
    return (
        spread(sums)
        .unionByName(counted.withColumns(nothing))
        .groupBy(*keys)
        .agg(F.sum("runs").alias("runs"), F.sum("values").alias("values"), F.sum("total").alias("total"))
        .select(*keys, "runs", "values", (F.col("total") / F.col("values")).alias("mean_value"))
    )
