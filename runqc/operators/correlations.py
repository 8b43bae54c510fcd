"""Rank correlations between the metrics of runs and the coverage of their samples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runqc.functions import numeric_value
from runqc.operators.metrics import METRIC_VALUES_SQL, metric_values
from runqc.session import checkpointed
from runqc.warehouse import Warehouse

# Sample columns that are averaged per run, with the name of the measure.
SAMPLE_MEASURES = {"mean_coverage": "Mean Coverage", "percent_on_target_reads": "Percent On Target Reads (%)"}

# Fewest runs with both values that a pair of measures needs.
MIN_RUNS = 10

# About how many values of a measure are ranked at once.
RUNS_PER_PIECE = 250_000

METRIC_CORRELATIONS_SQL = f"""
WITH samples AS (
  SELECT run_id, day_id, round(avg(CASE WHEN NOT isnan(mean_coverage) THEN mean_coverage END), 6) AS coverage,
         round(avg(CASE WHEN NOT isnan(percent_on_target_reads) THEN percent_on_target_reads END), 6) AS target
  FROM sample_bioinfo_analyses_qc GROUP BY ALL
),
measures AS (
  SELECT run_id, day_id, metric_label AS measure, value FROM ({METRIC_VALUES_SQL})
  UNION ALL SELECT run_id, day_id, 'Mean Coverage', coverage FROM samples WHERE coverage IS NOT NULL
  UNION ALL SELECT run_id, day_id, 'Percent On Target Reads (%)', target FROM samples WHERE target IS NOT NULL
),
pairs AS (
  SELECT r.platform_id, a.measure AS measure_a, b.measure AS measure_b, a.value AS a, b.value AS b
  FROM sequencing_run r JOIN measures a USING (run_id, day_id)
  JOIN measures b ON b.run_id = r.run_id AND b.day_id = r.day_id AND a.measure < b.measure
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY platform_id, measure_a, measure_b ORDER BY a)
            + (count(*) OVER (PARTITION BY platform_id, measure_a, measure_b, a) - 1) / 2 AS rank_a,
         rank() OVER (PARTITION BY platform_id, measure_a, measure_b ORDER BY b)
            + (count(*) OVER (PARTITION BY platform_id, measure_a, measure_b, b) - 1) / 2 AS rank_b
  FROM pairs
)
SELECT platform_id, measure_a, measure_b, count(*) AS n,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(rank_a, rank_b) END AS rho
FROM ranked GROUP BY ALL HAVING count(*) >= 10
"""


def _run_measures(wh: Warehouse) -> DataFrame:
    """Every value of a run and day: its metrics, and the means over its samples."""
    # Rounded, so that means of the same values tie in whatever order they are added.
    means = {name: F.round(F.avg(numeric_value(c)), 6).alias(name) for c, name in SAMPLE_MEASURES.items()}
    samples = wh.table("sample_bioinfo_analyses_qc").groupBy("run_id", "day_id").agg(*means.values())
    long = samples.unpivot(["run_id", "day_id"], list(means), "measure", "value").where("value IS NOT NULL")
    return metric_values(wh).withColumnRenamed("metric_label", "measure").unionByName(long)


def _placing(series: list, bounds: list[np.ndarray]):
    """A function that numbers a run's series and finds the piece of each value.

    Between two bounds of a series lies an even piece, and on a bound an odd one, so
    an odd piece has a single value.
    """
    platforms, measures = (pa.array(sorted(set(names))) for names in zip(*series))
    number = {name: i for i, name in enumerate(series)}
    numbers = np.array([[number.get((p, m), -1) for m in measures.to_pylist()] for p in platforms.to_pylist()])
    first = np.cumsum([0, *(2 * len(b) + 2 for b in bounds)])

    def place(batches):
        for batch in batches:
            lists = batch.column("m")
            flat, offsets = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            platform = np.repeat(pc.index_in(batch.column("platform_id"), platforms).to_numpy(zero_copy_only=False), np.diff(offsets))
            of = numbers[platform, pc.index_in(flat.field("measure"), measures).to_numpy(zero_copy_only=False)]
            value, piece = flat.field("value").to_numpy(zero_copy_only=False), first[of]
            for i in np.unique(of):
                mine = of == i
                piece[mine] += np.searchsorted(bounds[i], value[mine]) + np.searchsorted(bounds[i], value[mine], "right")
            ints = (pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(a, pa.int32())) for a in (of, piece))
            values = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(value))
            yield pa.RecordBatch.from_arrays([batch.column("run"), *ints, values], ["run", "series", "piece", "value"])

    return first, place


def _ranking(counts: np.ndarray, before: np.ndarray, total: np.ndarray, wide: bool):
    """A function that ranks the values of one piece among the runs that also have another series, for each that their run has.

    A rank is twice its distance from the mean rank, so it is whole also where equal values share theirs.
    """
    size = pa.int64() if wide else pa.int32()

    def rank(rows):
        piece, others = rows.column("piece")[0].as_py(), rows.column("others").combine_chunks()
        offsets = others.offsets.to_numpy() - others.offsets[0].as_py()
        other = others.flatten().to_numpy()
        if piece % 2:
            ranks = (2 * before[piece] + counts[piece] - total[piece])[other]
        else:
            # Ties are counted together, by their value's place among the distinct ones.
            distinct, tie = np.unique(rows.column("value").to_numpy(), return_inverse=True)
            present, column = np.unique(other, return_inverse=True)
            cell = np.repeat(tie, np.diff(offsets)) * len(present) + column
            equal = np.bincount(cell, minlength=len(distinct) * len(present)).reshape(len(distinct), -1)
            ranks = (2 * np.cumsum(equal, axis=0) - equal + (2 * before[piece] - total[piece])[present]).ravel()[cell]
        ranks = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ranks, size))
        of = rows.column("of").combine_chunks()
        return pa.Table.from_arrays([rows.column("run").combine_chunks(), of, ranks], ["run", "of", "ranks"])

    return rank


def _pair_sums(n_series: int):
    """A function that sums the products of both ranks of each pair of series over runs."""

    def add(batches):
        for batch in batches:
            runs = batch.column("m")
            if not len(runs):
                continue
            of, ranks = runs.flatten().field("of").to_numpy(), runs.flatten().field("ranks").flatten().to_numpy().astype(float)
            n = np.diff(runs.offsets.to_numpy()).astype(np.int64)
            # A run with n values has n times n ranks: row i has those of its value i beside each other value.
            start, cells = np.cumsum(n) - n, n * n
            width, corner = np.repeat(n, cells), np.repeat(np.cumsum(cells) - cells, cells)
            i, j = np.divmod(np.arange(len(ranks)) - corner, width)
            a, b = of[np.repeat(start, cells) + i], of[np.repeat(start, cells) + j]
            pair = a < b
            x, y, key = ranks[pair], ranks[(corner + j * width + i)[pair]], (a.astype(np.int64) * n_series + b)[pair]
            count = np.bincount(key)
            found = np.flatnonzero(count)
            sums = [np.bincount(key, weights)[found] for weights in (x * y, x * x, y * y)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (found, count[found], *sums)], ["pair", "n", "xy", "xx", "yy"])

    return add


def metric_correlations(wh: Warehouse) -> DataFrame:
    """Spearman rank correlation of every pair of measures, per platform.

    Ranks are taken among the runs that have both values, and equal values share
    their mean rank.  ``rho`` is NULL where a measure has one value only.  Pairs
    with fewer than ten such runs are left out.

    A series is one measure of one platform.  Its values are sorted once, in pieces
    of bounded size, and ranked there beside all other series at the same time.  So a
    run is sorted once per measure, not once per pair of its measures.
    """
    spark = wh.spark
    measures = _run_measures(wh).groupBy("run_id", "day_id").agg(F.sort_array(F.collect_list(F.struct("measure", "value"))).alias("m"))
    platforms = wh.table("sequencing_run").select("run_id", "day_id", "platform_id").where("platform_id IS NOT NULL")
    runs = platforms.join(measures, ["run_id", "day_id"]).select("platform_id", "m", F.monotonically_increasing_id().alias("run"))
    runs = checkpointed(runs, "run-measures")
    n_runs = runs.count()
    parts = 1 + n_runs // RUNS_PER_PIECE
    bounds = F.percentile_approx("x.value", [i / parts for i in range(1, parts)] or [0.5], 10_000)
    found = runs.select("platform_id", F.explode("m").alias("x")).groupBy("platform_id", "x.measure").agg(bounds.alias("bounds")).collect()
    found = sorted(found, key=lambda r: (r.platform_id.encode(), r.measure.encode()))
    result = "platform_id string, measure_a string, measure_b string, n long, rho double"
    if not found:
        return spark.createDataFrame([], result)
    series = [(r.platform_id, r.measure) for r in found]
    first, place = _placing(series, [np.unique(r.bounds) for r in found])
    placed = checkpointed(runs.mapInArrow(place, "run long, series array<int>, piece array<int>, value array<double>"), "placed-measures")

    # How many runs of each piece, and of those before it, have each other series.
    counts = np.zeros((first[-1], len(series)), np.int64)
    beside = placed.select("series", F.explode("piece").alias("piece")).select("piece", F.explode("series").alias("other"))
    for r in beside.groupBy("piece", "other").count().toLocalIterator():
        counts[r.piece, r.other] = r["count"]
    before, total = np.zeros_like(counts), np.zeros_like(counts)
    for start, end in zip(first, first[1:]):
        before[start:end] = np.cumsum(counts[start:end], axis=0) - counts[start:end]
        total[start:end] = counts[start:end].sum(axis=0)

    wide = n_runs >= 2**30
    values = placed.select("run", F.col("series").alias("others"), F.explode(F.arrays_zip("series", "piece", "value")).alias("x"))
    values = values.select("run", F.col("x.series").alias("of"), "x.piece", "x.value", "others")
    # Runs of equal values can be ranked apart, so that a very frequent value is spread over tasks.
    share = F.when(F.col("piece") % 2 == 1, F.col("run") % parts).otherwise(0).alias("share")
    rank = _ranking(counts, before, total, wide)
    ranks = values.groupBy("piece", share).applyInArrow(rank, f"run long, of int, ranks array<{'long' if wide else 'int'}>")
    by_run = ranks.groupBy("run").agg(F.sort_array(F.collect_list(F.struct("of", "ranks"))).alias("m")).select("m")
    sums = by_run.mapInArrow(_pair_sums(len(series)), "pair long, n long, xy double, xx double, yy double")
    sums = sums.groupBy("pair").agg(*[F.sum(c).alias(c) for c in ("n", "xy", "xx", "yy")]).where(F.col("n") >= MIN_RUNS)
    names = [(a * len(series) + b, p, x, y) for a, (p, x) in enumerate(series) for b, (q, y) in enumerate(series) if p == q and a < b]
    names = spark.createDataFrame(names or [(-1, "", "", "")], "pair long, platform_id string, measure_a string, measure_b string")
    rho = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("xy") / F.sqrt("xx") / F.sqrt("yy")))
    varies = (F.col("xx") > 0) & (F.col("yy") > 0)
    return sums.join(F.broadcast(names), "pair").select(
        "platform_id", "measure_a", "measure_b", "n", F.when(varies, rho).alias("rho")
    )
