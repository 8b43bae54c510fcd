"""Gaussian kernel density estimates of metric values, per group.

The bandwidth follows the normal reference rule (Silverman 1986):
``h = 1.06 * s * n^(-1/5)`` with ``s = min(sample stddev, IQR / 1.34)``; when
``s`` is 0 the first non-zero of the standard deviation, ``|Q1|`` and 1 is
used.  The curve is evaluated at ``steps`` evenly spaced points from the
group's minimum to its maximum.

Quartiles are exact (linear interpolation between order statistics).  They
come from a parallel sort (:mod:`runqc.operators.ranking`), never from an
aggregate that holds a group's values in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runqc.operators.ranking import row_positions
from runqc.session import checkpointed
from runqc.warehouse import broadcast_if_small

SQRT_2PI = math.sqrt(2.0 * math.pi)

# The density of one label's values, as DuckDB SQL over a relation ``x(value)``.
KDE_SQL_TEMPLATE = """
WITH x AS ({values_sql}),
s AS (
  SELECT count(*) AS n, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi,
         quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM x
),
b AS (
  SELECT *, 1.06 * (CASE WHEN least(sd, (q3 - q1) / 1.34) > 0 THEN least(sd, (q3 - q1) / 1.34)
                        WHEN sd <> 0 THEN sd WHEN q1 <> 0 THEN abs(q1) ELSE 1 END)
            * pow(n, -0.2) AS bandwidth
  FROM s WHERE n >= 2
),
g AS (
  SELECT CAST(i AS INT) AS grid_index,
         lo + i * (hi - lo) / ({steps} - 1) AS grid_value, n, bandwidth
  FROM b, range(0, {steps}) r(i)
)
SELECT g.grid_index, g.grid_value,
       avg(exp(-0.5 * pow((g.grid_value - x.value) / g.bandwidth, 2))) / (g.bandwidth * sqrt(2 * pi()))
         AS density,
       g.n, g.bandwidth
FROM g, x GROUP BY g.grid_index, g.grid_value, g.n, g.bandwidth
"""


def bandwidth_stats(values: DataFrame, groups: list[str], value: str = "value") -> DataFrame:
    """Per group: n, sample stddev, min, max, exact quartiles and the bandwidth.

    Groups with fewer than two values are left out.
    """
    basic = values.groupBy(*groups).agg(
        F.count(value).alias("n"),
        F.stddev_samp(value).alias("sd"),
        F.min(value).alias("lo"),
        F.max(value).alias("hi"),
    ).where(F.col("n") >= 2)
    basic = basic.withColumn("h1", (F.col("n") - 1) * 0.25).withColumn("h3", (F.col("n") - 1) * 0.75)
    ranked = row_positions(values.select(*groups, value), [F.col(value)], groups, "_pos")
    small = broadcast_if_small(basic.select(*groups, "h1", "h3"))
    at = ranked.join(small, groups, "inner")

    def pick(hcol: str, offset: int):
        target = F.floor(F.col(hcol)).cast("long") + offset + 1
        return F.max(F.when(F.col("_pos") == target, F.col(value)))

    picks = at.groupBy(*groups).agg(
        pick("h1", 0).alias("q1_lo"),
        pick("h1", 1).alias("q1_hi"),
        pick("h3", 0).alias("q3_lo"),
        pick("h3", 1).alias("q3_hi"),
    )
    stats = basic.join(picks, groups, "inner")

    def interp(hcol: str, lo: str, hi: str):
        frac = F.col(hcol) - F.floor(F.col(hcol))
        return F.col(lo) + frac * (F.coalesce(F.col(hi), F.col(lo)) - F.col(lo))

    stats = stats.withColumn("q1", interp("h1", "q1_lo", "q1_hi")).withColumn(
        "q3", interp("h3", "q3_lo", "q3_hi")
    )
    s_ref = F.least(F.col("sd"), (F.col("q3") - F.col("q1")) / F.lit(1.34))
    s = (
        F.when(s_ref > 0, s_ref)
        .when(F.col("sd") != 0, F.col("sd"))
        .when(F.col("q1") != 0, F.abs(F.col("q1")))
        .otherwise(F.lit(1.0))
    )
    return stats.withColumn(
        "bandwidth", F.lit(1.06) * s * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    ).select(*groups, "n", "sd", "lo", "hi", "q1", "q3", "bandwidth")


def _materialise(values: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Compute the (group, value) pairs once: statistics, ranks and the curve all read them.

    The checkpoint goes to the session's shared checkpoint folder, so the
    pairs survive the loss of an executor.
    """
    return checkpointed(values.select(*groups, value))


def _grid_value(steps: int):
    return F.col("lo") + F.col("grid_index") * (F.col("hi") - F.col("lo")) / F.lit(steps - 1)


def kde(values: DataFrame, groups: list[str], value: str = "value", steps: int = 200) -> DataFrame:
    """Exact kernel density per group on ``steps`` grid points.

    Each distinct value contributes to every grid point of its group, as often as
    it occurs; the contributions are summed with a partial aggregate, so the
    shuffle carries at most ``steps`` rows per group and task.  Cost is ``steps``
    times the distinct values.
    """
    values = _materialise(values, groups, value)
    stats = broadcast_if_small(bandwidth_stats(values, groups, value))
    grid = F.sequence(F.lit(0), F.lit(steps - 1))
    contrib = (
        values.groupBy(*groups, F.col(value).alias("_x"))
        .agg(F.count("*").alias("_w"))
        .join(stats.select(*groups, "lo", "hi", "bandwidth"), groups, "inner")
        .select(*groups, "_x", "_w", "lo", "hi", "bandwidth", F.explode(grid).alias("grid_index"))
        .withColumn("_z", (_grid_value(steps) - F.col("_x")) / F.col("bandwidth"))
        .groupBy(*groups, "grid_index")
        .agg(F.sum(F.col("_w") * F.exp(F.lit(-0.5) * F.col("_z") * F.col("_z"))).alias("_k"))
    )
    return _finish(contrib, stats, groups, steps)


def _finish(contrib: DataFrame, stats: DataFrame, groups: list[str], steps: int) -> DataFrame:
    return contrib.join(stats, groups, "inner").select(
        *groups,
        F.col("grid_index").cast("int").alias("grid_index"),
        _grid_value(steps).alias("grid_value"),
        (F.col("_k") / (F.col("n") * F.col("bandwidth") * F.lit(SQRT_2PI))).alias("density"),
        "n",
        "bandwidth",
    )


def binned_kde(
    values: DataFrame,
    groups: list[str],
    value: str = "value",
    steps: int = 200,
    bins_per_bandwidth: int = 20,
) -> DataFrame:
    """Kernel density per group from linearly binned values.

    Values are first spread over bins ``bandwidth / bins_per_bandwidth`` wide
    (each value split between its two nearest bin centres), which is an
    exact, partially aggregated count.  The curve is then evaluated from the
    bins, so the cost after the first pass depends on the spread of the data
    in bandwidths, not on the number of values.  The error is second order in
    the bin width, far below 1% of the peak at the default width.  ``n``,
    ``bandwidth`` and the grid are exact.
    """
    values = _materialise(values, groups, value)
    stats = broadcast_if_small(bandwidth_stats(values, groups, value))
    width = F.col("bandwidth") / F.lit(float(bins_per_bandwidth))
    pos = (F.col("_x") - F.col("lo")) / width
    left = F.floor(pos).cast("long")
    frac = pos - F.floor(pos)
    spread = (
        values.select(*groups, F.col(value).alias("_x"))
        .join(stats.select(*groups, "lo", "bandwidth"), groups, "inner")
        .select(
            *groups,
            F.explode(
                F.array(
                    F.struct(left.alias("b"), (F.lit(1.0) - frac).alias("w")),
                    F.struct((left + 1).alias("b"), frac.alias("w")),
                )
            ).alias("_bw"),
        )
        .select(*groups, F.col("_bw.b").alias("bin"), F.col("_bw.w").alias("w"))
        .where(F.col("w") > 0)
        .groupBy(*groups, "bin")
        .agg(F.sum("w").alias("w"))
    )
    grid = F.sequence(F.lit(0), F.lit(steps - 1))
    centre = F.col("lo") + F.col("bin") * F.col("bandwidth") / F.lit(float(bins_per_bandwidth))
    contrib = (
        spread.join(stats.select(*groups, "lo", "hi", "bandwidth"), groups, "inner")
        .select(*groups, "w", centre.alias("_c"), "lo", "hi", "bandwidth", F.explode(grid).alias("grid_index"))
        .withColumn("_z", (_grid_value(steps) - F.col("_c")) / F.col("bandwidth"))
        .groupBy(*groups, "grid_index")
        .agg(F.sum(F.col("w") * F.exp(F.lit(-0.5) * F.col("_z") * F.col("_z"))).alias("_k"))
    )
    return _finish(contrib, stats, groups, steps)
