"""Quality monitoring: control limits, drift, change points, completeness, audits.

These reports watch instruments and chemistries over time.  Where a method is
iterative (sigma clipping, segmentation), the iteration runs over small
per-group summaries; the values themselves are only ever scanned by
distributed aggregates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runqc.functions import numeric_value, parse_date
from runqc.operators.metrics import metric_values
from runqc.operators.validate import in_calendar
from runqc.session import checkpointed, ship_package
from runqc.warehouse import Warehouse, broadcast_if_small

INSTRUMENT_METRIC_DRIFT_SQL_TEMPLATE = """
SELECT r.instrument_id, v.metric_label, CAST(date_trunc('month', r.day_id) AS DATE) AS month,
       avg(v.value) AS mean_value, count(*) AS "values"
FROM sequencing_run r JOIN ({values}) v USING (run_id, day_id)
WHERE r.instrument_id IS NOT NULL GROUP BY ALL
"""

METRIC_COMPLETENESS_SQL = """
WITH present_ids AS (
  SELECT DISTINCT metric_id FROM sequencing_qc_metrics
  WHERE value_number IS NOT NULL AND NOT isnan(value_number)
),
expected AS (
  SELECT d.metric_id, d.platform_id FROM qc_metric_definitions d JOIN present_ids USING (metric_id)
  WHERE d.scope = 'run' AND d.value_type = 'number'
),
present AS (
  SELECT r.run_id, r.day_id, count(DISTINCT m.metric_id) AS present
  FROM sequencing_run r JOIN sequencing_qc_metrics m USING (run_id, day_id)
  JOIN expected e ON e.metric_id = m.metric_id AND (e.platform_id IS NULL OR e.platform_id = r.platform_id)
  WHERE m.value_number IS NOT NULL AND NOT isnan(m.value_number)
  GROUP BY r.run_id, r.day_id
)
SELECT r.run_id, r.day_id,
       (SELECT count(*) FROM expected e WHERE e.platform_id IS NULL OR e.platform_id = r.platform_id)
         AS expected,
       coalesce(p.present, 0) AS present,
       (SELECT count(*) FROM expected e WHERE e.platform_id IS NULL OR e.platform_id = r.platform_id)
         - coalesce(p.present, 0) AS missing
FROM sequencing_run r LEFT JOIN present p USING (run_id, day_id)
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH l AS (
  SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_day,
         CASE WHEN regexp_matches(day_id, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_strptime(day_id, '%Y-%m-%d')::DATE END AS day
  FROM landed_run_info
)
SELECT landing_day, count(*) AS rows,
       count(*) FILTER (WHERE landing_day - day > 7) AS late,
       count(*) FILTER (WHERE day IS NULL) AS unparsable,
       CAST(max(landing_day - day) AS INT) AS max_lag_days
FROM l GROUP BY landing_day
"""

REFERENCE_AUDIT_SQL = """
SELECT 'run_instrument' AS check_name, count(*) AS bad FROM sequencing_run
WHERE instrument_id IS NOT NULL AND instrument_id NOT IN (SELECT instrument_id FROM instruments)
UNION ALL
SELECT 'run_chemistry', count(*) FROM sequencing_run WHERE sequencing_chemistry_id IS NOT NULL
  AND sequencing_chemistry_id NOT IN (SELECT sequencing_chemistry_id FROM sequencing_chemistry)
UNION ALL
SELECT 'run_day', count(*) FROM sequencing_run
WHERE day_id < DATE '2020-01-01' OR day_id > DATE '2050-12-31'
UNION ALL
SELECT 'metric_run', count(*) FROM sequencing_qc_metrics m
WHERE NOT EXISTS (SELECT 1 FROM sequencing_run r WHERE r.run_id = m.run_id AND r.day_id = m.day_id)
UNION ALL
SELECT 'metric_definition', count(*) FROM sequencing_qc_metrics
WHERE metric_id NOT IN (SELECT metric_id FROM qc_metric_definitions)
UNION ALL
SELECT 'run_key_repeat', coalesce(sum(n - 1), 0) FROM (
  SELECT count(*) AS n FROM sequencing_run GROUP BY run_id, day_id HAVING count(*) > 1)
UNION ALL
SELECT 'analysis_run', count(*) FROM sample_bioinfo_analyses_qc a
WHERE NOT EXISTS (SELECT 1 FROM sequencing_run r WHERE r.run_id = a.run_id)
"""

APPROX_METRIC_QUANTILES_ACCURACY = 10_000


def run_values(wh: Warehouse, run_columns: list[str]) -> DataFrame:
    """Metric values of stored runs with the given run columns attached."""
    runs = wh.table("sequencing_run").select("run_id", "day_id", *run_columns)
    return runs.join(metric_values(wh), ["run_id", "day_id"], "inner")


def instrument_metric_drift(wh: Warehouse) -> DataFrame:
    """Monthly mean and count of each metric label per instrument."""
    return (
        run_values(wh, ["instrument_id"])
        .where(F.col("instrument_id").isNotNull())
        .groupBy("instrument_id", "metric_label", F.trunc("day_id", "month").alias("month"))
        .agg(F.avg("value").alias("mean_value"), F.count("*").alias("values"))
    )


def approx_metric_quantiles(wh: Warehouse, accuracy: int = APPROX_METRIC_QUANTILES_ACCURACY) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each label per protocol.

    ``percentile_approx`` keeps a bounded sketch per group, so a protocol
    holding a third of all runs costs no more memory than any other; each
    quantile is one of the group's values, within ``1 / accuracy`` of rank.
    """
    pcts = F.array(F.lit(0.05), F.lit(0.5), F.lit(0.95))
    return (
        run_values(wh, ["run_description"])
        .where(F.col("run_description").isNotNull())
        .groupBy("run_description", "metric_label")
        .agg(F.count("*").alias("n"), F.percentile_approx("value", pcts, accuracy).alias("_q"))
        .select(
            "run_description",
            "metric_label",
            "n",
            F.col("_q")[0].alias("p05"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p95"),
        )
    )


def sigma_clipped_control_limits(wh: Warehouse, k: float = 3.0) -> DataFrame:
    """Control limits per chemistry and label by repeated ``k``-sigma trimming.

    Each pass computes mean and sample standard deviation of the values still
    kept and drops those further than ``k`` sd from the mean; a group stops
    when a pass drops nothing, fewer than 3 values remain or all of them are
    equal.  The kept set is
    always the values inside the intersection of the earlier limits, so the
    only state carried between passes is one small row per group; every pass
    is one distributed aggregate over the values.
    """
    spark = wh.spark
    values = checkpointed(
        run_values(wh, ["sequencing_chemistry_id"])
        .where(F.col("sequencing_chemistry_id").isNotNull())
        .select("sequencing_chemistry_id", "metric_label", "value")
    )
    groups = ["sequencing_chemistry_id", "metric_label"]

    def stats(frame: DataFrame) -> DataFrame:
        return frame.groupBy(*groups).agg(
            F.count("*").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd")
        )

    current = {tuple(r[g] for g in groups): r.asDict() for r in stats(values).where(F.col("n") >= 2).collect()}
    state = {
        key: {"lo": None, "hi": None, "n": row["n"], "mean": row["mean"], "sd": row["sd"], "passes": 1, "done": False}
        for key, row in current.items()
    }
    schema = "sequencing_chemistry_id string, metric_label string, lo double, hi double"
    while True:
        for s in state.values():
            if not s["sd"]:
                s["done"] = True
            if not s["done"]:
                lo, hi = s["mean"] - k * s["sd"], s["mean"] + k * s["sd"]
                s["lo"] = lo if s["lo"] is None else max(s["lo"], lo)
                s["hi"] = hi if s["hi"] is None else min(s["hi"], hi)
        active = [(key[0], key[1], s["lo"], s["hi"]) for key, s in state.items() if not s["done"]]
        if not active:
            break
        bounds = F.broadcast(spark.createDataFrame(active, schema))
        kept = values.join(bounds, groups, "inner").where(F.col("value").between(F.col("lo"), F.col("hi")))
        passed = {(r["sequencing_chemistry_id"], r["metric_label"]): r for r in stats(kept).collect()}
        for key in [a[:2] for a in active]:
            s, r = state[key], passed.get(key)
            if r is None:
                # Rounding put the limits beside equal values: nothing is an outlier.
                s["done"] = True
                continue
            if r["n"] == s["n"]:
                s["done"] = True
                continue
            s.update(n=r["n"], mean=r["mean"], sd=r["sd"], passes=s["passes"] + 1)
            if r["n"] < 3:
                s["done"] = True
    rows = [
        (key[0], key[1], s["mean"], s["sd"],
         None if s["sd"] is None else s["mean"] - k * s["sd"],
         None if s["sd"] is None else s["mean"] + k * s["sd"],
         s["n"], s["passes"])
        for key, s in state.items()
    ]
    return spark.createDataFrame(
        rows,
        "sequencing_chemistry_id string, metric_label string, mean double, sd double, "
        "lower double, upper double, kept long, iterations int",
    )


def metric_completeness(wh: Warehouse) -> DataFrame:
    """Per stored run row: expected reporting metrics, those with a value, and the gap.

    Expected metrics are numeric run-scope definitions of the run's platform
    (or of all platforms) that have a value somewhere.
    """
    facts = wh.table("sequencing_qc_metrics").where(numeric_value("value_number").isNotNull())
    definitions = wh.table("qc_metric_definitions").where((F.col("scope") == "run") & (F.col("value_type") == "number"))
    found = definitions.join(facts.select("metric_id").distinct(), "metric_id", "left_semi")
    expected = found.groupBy("metric_id").agg(F.collect_set("platform_id").alias("platforms"), F.count_if(F.col("platform_id").isNull()).alias("common"))
    # A run's metrics are bits of a few numbers, so that a task keeps one short row per run.
    metrics = sorted(expected.collect())
    words = range(-(-len(metrics) // 63))
    places = [(m.metric_id, i // 63, 1 << i % 63) for i, m in enumerate(metrics)]
    numbered = F.broadcast(wh.spark.createDataFrame(places, "metric_id string, word int, bit long"))
    present = facts.join(numbered, "metric_id").groupBy("run_id", "day_id").agg(
        F.count("*").alias("_n"), *[F.bit_or(F.when(F.col("word") == w, F.col("bit"))).alias(f"_w{w}") for w in words]
    )
    runs = wh.table("sequencing_run").select("run_id", "day_id", "platform_id")
    reporting = []
    for (platform,) in runs.select("platform_id").distinct().collect():
        bits = [bit if m.common or platform in m.platforms else 0 for m, (_, _, bit) in zip(metrics, places, strict=True)]
        reporting.append((platform, sum(map(bool, bits)), [sum(bits[63 * w:63 * w + 63]) for w in words]))
    per_platform = F.broadcast(wh.spark.createDataFrame(reporting, "platform_id string, expected long, masks array<long>"))
    counted = [F.coalesce(F.bit_count(F.col(f"_w{w}").bitwiseAND(F.col("masks")[w])), F.lit(0)) for w in words]
    return (
        runs.join(per_platform, "platform_id", "left")
        .join(present, ["run_id", "day_id"], "left")
        .select(
            "run_id",
            "day_id",
            F.coalesce("expected", F.lit(0)).cast("bigint").alias("expected"),
            sum(counted, F.lit(0)).cast("bigint").alias("present"),
        )
        .withColumn("missing", F.col("expected") - F.col("present"))
    )


def utc_date(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(micros_per_day)).cast("int"))


def late_arrival_report(wh: Warehouse, landed: DataFrame | None = None, late_days: int = 7) -> DataFrame:
    """Per UTC landing day: rows landed, rows late for their run day, unparsable days, largest lag."""
    landed = wh.table("landed_run_info") if landed is None else landed
    rows = landed.select(
        utc_date("landed_at").alias("landing_day"),
        parse_date("day_id").alias("day"),
    ).withColumn("lag", F.datediff("landing_day", "day"))
    return rows.groupBy("landing_day").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("lag") > late_days).alias("late"),
        F.count_if(F.col("day").isNull()).alias("unparsable"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )


def reference_audit(wh: Warehouse) -> DataFrame:
    """Rows of stored tables that break a declared key or reference, per check (0 when clean)."""
    runs = wh.table("sequencing_run")
    metrics = wh.table("sequencing_qc_metrics")
    inst = wh.dim_distinct("instruments", "instrument_id")
    chem = wh.dim_distinct("sequencing_chemistry", "sequencing_chemistry_id")
    defs = wh.dim_distinct("qc_metric_definitions", "metric_id")
    run_keys = runs.select("run_id", "day_id").distinct()
    checks = [
        ("run_instrument", runs.where(F.col("instrument_id").isNotNull()).join(inst, "instrument_id", "left_anti")),
        ("run_chemistry", runs.where(F.col("sequencing_chemistry_id").isNotNull()).join(chem, "sequencing_chemistry_id", "left_anti")),
        ("run_day", runs.where(~in_calendar(F.col("day_id")))),
        ("metric_run", metrics.join(run_keys, ["run_id", "day_id"], "left_anti")),
        ("metric_definition", metrics.join(defs, "metric_id", "left_anti")),
        ("analysis_run", wh.table("sample_bioinfo_analyses_qc").join(runs.select("run_id").distinct(), "run_id", "left_anti")),
    ]
    frames = [df.agg(F.count("*").alias("bad")).select(F.lit(name).alias("check_name"), "bad") for name, df in checks]
    repeats = (
        runs.groupBy("run_id", "day_id")
        .agg(F.count("*").alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("bad"))
        .select(F.lit("run_key_repeat").alias("check_name"), "bad")
    )
    out = frames[0]
    for f in frames[1:] + [repeats]:
        out = out.unionByName(f)
    return out


def _segment(days: np.ndarray, means: np.ndarray, weights: np.ndarray, min_size: int, min_gain: float,
             found: list) -> None:
    """Binary segmentation of a weighted series: split where the weighted SSE drops most."""
    n = len(means)
    if n < 2 * min_size:
        return
    w = weights
    cw = np.cumsum(w)
    cs = np.cumsum(w * means)
    cq = np.cumsum(w * means * means)
    total_sse = cq[-1] - cs[-1] ** 2 / cw[-1]
    best, best_i = 0.0, -1
    for i in range(min_size, n - min_size + 1):
        lw, ls, lq = cw[i - 1], cs[i - 1], cq[i - 1]
        rw, rs, rq = cw[-1] - lw, cs[-1] - ls, cq[-1] - lq
        sse = (lq - ls * ls / lw) + (rq - rs * rs / rw)
        gain = total_sse - sse
        if gain > best:
            best, best_i = gain, i
    if best_i < 0 or total_sse <= 0:
        return
    # Accept the split when it explains a sizeable share of the variation
    # and the two levels differ by more than the noise of their means.
    lw = cw[best_i - 1]
    rw = cw[-1] - lw
    left_mean = cs[best_i - 1] / lw
    right_mean = (cs[-1] - cs[best_i - 1]) / rw
    resid_var = max((total_sse - best) / max(cw[-1] - 2, 1.0), 1e-12)
    z = abs(right_mean - left_mean) / np.sqrt(resid_var * (1.0 / lw + 1.0 / rw))
    if best / total_sse < min_gain or z < 4.0:
        return
    found.append((days[best_i], float(left_mean), float(right_mean), float(z)))
    _segment(days[:best_i], means[:best_i], weights[:best_i], min_size, min_gain, found)
    _segment(days[best_i:], means[best_i:], weights[best_i:], min_size, min_gain, found)


def instrument_change_points(wh: Warehouse, min_days: int = 10, min_gain: float = 0.05) -> DataFrame:
    """Days where an instrument's metric level shifts, by binary segmentation.

    Values are first reduced to one weighted mean per (instrument, label,
    day) by a distributed aggregate, so each series handed to pandas is
    bounded by the number of calendar days, whatever the number of runs.
    Each accepted split gives a row with the levels before and after and a
    z-score of the shift.
    """
    ship_package(wh.spark)
    daily = (
        run_values(wh, ["instrument_id"])
        .where(F.col("instrument_id").isNotNull())
        .groupBy("instrument_id", "metric_label", "day_id")
        .agg(F.avg("value").alias("mean"), F.count("*").alias("weight"))
    )

    def split(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day_id")
        found: list = []
        _segment(
            pdf["day_id"].to_numpy(),
            pdf["mean"].to_numpy(dtype=float),
            pdf["weight"].to_numpy(dtype=float),
            min_days,
            min_gain,
            found,
        )
        return pd.DataFrame(
            {
                "instrument_id": pd.Series([pdf["instrument_id"].iloc[0]] * len(found), dtype=object),
                "metric_label": pd.Series([pdf["metric_label"].iloc[0]] * len(found), dtype=object),
                "change_day": pd.Series([f[0] for f in found], dtype=object),
                "level_before": pd.Series([f[1] for f in found], dtype=float),
                "level_after": pd.Series([f[2] for f in found], dtype=float),
                "z_score": pd.Series([f[3] for f in found], dtype=float),
            }
        )

    return daily.groupBy("instrument_id", "metric_label").applyInPandas(
        split,
        "instrument_id string, metric_label string, change_day date, level_before double, "
        "level_after double, z_score double",
    )
