"""Laboratory control rules over the results of the positive control sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runqc.operators.ranking import row_positions
from runqc.operators.samples import POSITIVE_CONTROL, sample_lookup
from runqc.session import checkpointed
from runqc.warehouse import Warehouse, broadcast_if_small

MEASURES = ["mean_coverage", "percent_on_target_reads"]

# Values of a series that one task looks at, and how far back the rules reach.
BLOCK, REACH = 100_000, 9

CONTROL_RULE_VIOLATIONS_SQL = f"""
WITH v AS (
  SELECT library_id, measure, day_id, run_id, value
  FROM (SELECT library_id, day_id, run_id, {", ".join(MEASURES)} FROM sample_bioinfo_analyses_qc
        WHERE sample_id = '{POSITIVE_CONTROL}')
  UNPIVOT (value FOR measure IN ({", ".join(MEASURES)}))
  WHERE NOT isnan(value)
),
s AS (
  SELECT library_id, measure, avg(value) AS mean, stddev_samp(value) AS sd FROM v
  GROUP BY ALL HAVING min(value) < max(value)
),
z AS (SELECT v.*, (value - mean) / sd AS z FROM v JOIN s USING (library_id, measure)),
w AS (
  SELECT *, min(z) OVER w2 AS low2, max(z) OVER w2 AS high2, count(*) OVER w4 AS n4, min(z) OVER w4 AS low4,
         max(z) OVER w4 AS high4, count(*) OVER w10 AS n10, min(z) OVER w10 AS low10, max(z) OVER w10 AS high10,
         count(*) OVER w2 AS n2
  FROM z
  WINDOW w2 AS (PARTITION BY library_id, measure ORDER BY day_id, run_id ROWS 1 PRECEDING),
         w4 AS (PARTITION BY library_id, measure ORDER BY day_id, run_id ROWS 3 PRECEDING),
         w10 AS (PARTITION BY library_id, measure ORDER BY day_id, run_id ROWS 9 PRECEDING)
)
SELECT library_id, measure, day_id, run_id, rule, value, z
FROM (SELECT *, unnest([CASE WHEN abs(z) > 3 THEN '1_3s' END,
                        CASE WHEN n2 = 2 AND (low2 > 2 OR high2 < -2) THEN '2_2s' END,
                        CASE WHEN low2 < -2 AND high2 > 2 THEN 'R_4s' END,
                        CASE WHEN n4 = 4 AND (low4 > 1 OR high4 < -1) THEN '4_1s' END,
                        CASE WHEN n10 = 10 AND (low10 > 0 OR high10 < 0) THEN '10_x' END]) AS rule FROM w)
WHERE rule IS NOT NULL
"""


def control_rule_violations(wh: Warehouse, sample_id: str = POSITIVE_CONTROL, block: int = BLOCK) -> DataFrame:
    """Each result of a control sample that breaks a control rule, one row per rule.

    A series is one measure of one library over all days.  Its values are judged
    by their distance from the series mean in standard deviations (z), alone
    (``1_3s``) or with the values before them (``2_2s``, ``R_4s``, ``4_1s``,
    ``10_x``).  Missing values are left out; a series without spread breaks none.

    A series can be very long, so it is numbered in parallel and cut into blocks.
    Each block also gets the last values before it, as far as the rules reach.
    """
    series = ["library_id", "measure"]
    results = sample_lookup(wh, sample_id).select("library_id", "day_id", "run_id", *MEASURES)
    values = results.unpivot(["library_id", "day_id", "run_id"], MEASURES, "measure", "value")
    values = checkpointed(values.where(F.col("value").isNotNull() & ~F.isnan("value")), "control-values")
    spread = values.groupBy(*series).agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"), (F.min("value") < F.max("value")).alias("varies")
    )
    placed = row_positions(values, ["day_id", "run_id"], series, "at").withColumn("at", F.col("at") - 1)
    scored = placed.join(broadcast_if_small(spread.where("varies")), series).withColumn("z", (F.col("value") - F.col("mean")) / F.col("sd"))

    own = F.floor(F.col("at") / block)
    blocks = scored.withColumn("block", F.explode(F.array_distinct(F.array(own, F.floor((F.col("at") + REACH) / block)))))

    def last(n: int):
        """The lowest and highest z of a value and those before it, if there are ``n`` of them."""
        rows = Window.partitionBy(*series, "block").orderBy("at").rowsBetween(1 - n, 0)
        full = F.count("*").over(rows) == n
        return F.when(full, F.min("z").over(rows)), F.when(full, F.max("z").over(rows))

    (low2, high2), (low4, high4), (low10, high10) = last(2), last(4), last(10)
    rules = {
        "1_3s": F.abs("z") > 3,
        "2_2s": (low2 > 2) | (high2 < -2),
        "R_4s": (low2 < -2) & (high2 > 2),
        "4_1s": (low4 > 1) | (high4 < -1),
        "10_x": (low10 > 0) | (high10 < 0),
    }
    broken = F.array_compact(F.array(*[F.when(breaks, F.lit(rule)) for rule, breaks in rules.items()]))
    judged = blocks.withColumn("rules", broken).where(F.col("block") == own)
    return judged.select(*series, "day_id", "run_id", F.explode("rules").alias("rule"), "value", "z")
