"""Sample-level QC: analyses, extractions and library preparations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runqc.functions import numeric_value
from runqc.operators.asof import latest_by_day
from runqc.operators.ranking import row_positions
from runqc.schema import ANALYSIS_KEY, ANALYSIS_MEASURES
from runqc.warehouse import Warehouse

POSITIVE_CONTROL = "CTRL-POS-01"

BIOINFO_ANALYSES_SQL = """
SELECT sample_id, run_id, library_id, day_id, mean_coverage, cov_20x, percent_on_target_reads
FROM sample_bioinfo_analyses_qc WHERE day_id BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""

SAMPLE_LOOKUP_SQL = """
SELECT sample_id, run_id, library_id, day_id, total_sequences, reads_mapped, mean_coverage
FROM sample_bioinfo_analyses_qc WHERE sample_id = 'CTRL-POS-01'
"""

SAMPLE_IDS_SQL = """
SELECT row_number() OVER (ORDER BY sample_id) AS position, sample_id
FROM (SELECT DISTINCT sample_id FROM sample_bioinfo_analyses_qc)
"""

COVERAGE_SERIES_SQL = """
SELECT sample_id, run_id, library_id, day_id, mean_coverage, percent_on_target_reads
FROM sample_bioinfo_analyses_qc
"""

CONCENTRATION_SERIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY day_id DESC, sample_id) AS INT) AS rank,
       sample_id, day_id, concentration
FROM extraction_qc ORDER BY day_id DESC, sample_id LIMIT 100
"""

CONTROL_SAMPLE_TREND_SQL = """
SELECT CAST(date_trunc('month', day_id) AS DATE) AS month, count(*) AS analyses,
       avg(CASE WHEN isnan(mean_coverage) THEN NULL ELSE mean_coverage END) AS mean_coverage,
       avg(CASE WHEN isnan(percent_on_target_reads) THEN NULL ELSE percent_on_target_reads END)
         AS mean_on_target
FROM sample_bioinfo_analyses_qc WHERE sample_id = 'CTRL-POS-01' GROUP BY 1
"""

SAMPLE_QC_FUNNEL_SQL = """
WITH ids AS (SELECT sample_id FROM extraction_qc UNION SELECT sample_id FROM library_qc
             UNION SELECT sample_id FROM sample_bioinfo_analyses_qc),
e AS (SELECT sample_id, count(*) AS extractions FROM extraction_qc GROUP BY 1),
e_last AS (SELECT sample_id, concentration FROM (
             SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY day_id DESC) AS rn
             FROM extraction_qc) WHERE rn = 1),
l AS (SELECT sample_id, count(*) AS libraries FROM library_qc GROUP BY 1),
l_last AS (SELECT sample_id, concentration FROM (
             SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY day_id DESC, library_id) AS rn
             FROM library_qc) WHERE rn = 1),
a AS (SELECT sample_id, count(*) AS analyses FROM sample_bioinfo_analyses_qc GROUP BY 1)
SELECT ids.sample_id, coalesce(e.extractions, 0) AS extractions, coalesce(l.libraries, 0) AS libraries,
       coalesce(a.analyses, 0) AS analyses, e_last.concentration AS last_extraction_conc,
       l_last.concentration AS last_library_conc
FROM ids LEFT JOIN e USING (sample_id) LEFT JOIN e_last USING (sample_id)
LEFT JOIN l USING (sample_id) LEFT JOIN l_last USING (sample_id) LEFT JOIN a USING (sample_id)
"""


SAMPLE_LINEAGE_SQL = """
WITH runs_once AS (SELECT DISTINCT run_id, day_id, run_description FROM sequencing_run),
l AS (SELECT DISTINCT sample_id, library_id, day_id AS library_day, concentration AS library_conc, fragment_size FROM library_qc),
e AS (SELECT DISTINCT sample_id, day_id AS extraction_day, concentration AS extraction_conc FROM extraction_qc),
prepared AS (
  SELECT a.sample_id, a.run_id, a.library_id, a.day_id, a.mean_coverage, l.library_day, l.library_conc, l.fragment_size,
         coalesce(l.library_day, a.day_id) AS extracted_by
  FROM sample_bioinfo_analyses_qc a
  ASOF LEFT JOIN l ON a.sample_id = l.sample_id AND a.library_id = l.library_id AND a.day_id >= l.library_day
)
SELECT p.sample_id, p.run_id, p.library_id, p.day_id, r.run_description, p.library_day, p.library_conc, p.fragment_size,
       e.extraction_day, e.extraction_conc, CAST(p.day_id - e.extraction_day AS INT) AS turnaround_days, p.mean_coverage
FROM prepared p
ASOF LEFT JOIN e ON p.sample_id = e.sample_id AND p.extracted_by >= e.extraction_day
LEFT JOIN runs_once r ON p.run_id = r.run_id AND p.day_id = r.day_id
"""


def sample_lineage(wh: Warehouse) -> DataFrame:
    """Every sample analysis with its run's protocol, library preparation and extraction.

    The preparation is the sample and library's latest on or before the analysis
    day; the extraction is the sample's latest on or before the preparation, or
    the analysis if there is none.
    """
    analyses = wh.table("sample_bioinfo_analyses_qc").select(*ANALYSIS_KEY, "mean_coverage")
    preparations = wh.table("library_qc").select("sample_id", "library_id", "day_id", F.col("concentration").alias("conc"), "fragment_size")
    extractions = wh.table("extraction_qc").select("sample_id", "day_id", F.col("concentration").alias("conc"))
    protocols = wh.table("sequencing_run").groupBy("run_id", "day_id").agg(F.max("run_description").alias("run_description"))
    prepared = latest_by_day(analyses, preparations, ["sample_id", "library_id"], "day_id", "library_")
    prepared = prepared.withColumn("extracted_by", F.coalesce("library_day", "day_id"))
    traced = latest_by_day(prepared, extractions, ["sample_id"], "extracted_by", "extraction_")
    return traced.join(protocols, ["run_id", "day_id"], "left").select(
        *ANALYSIS_KEY,
        "run_description",
        "library_day",
        "library_conc",
        F.col("library_fragment_size").alias("fragment_size"),
        "extraction_day",
        "extraction_conc",
        F.date_diff("day_id", "extraction_day").alias("turnaround_days"),
        "mean_coverage",
    )


def bioinfo_analyses(wh: Warehouse, year: int | None = None) -> DataFrame:
    """Sample analyses, optionally of one calendar year (a date range the scan can prune on)."""
    df = wh.table("sample_bioinfo_analyses_qc")
    if year is not None:
        df = df.where(F.col("day_id").between(dt.date(int(year), 1, 1), dt.date(int(year), 12, 31)))
    return df


def sample_lookup(wh: Warehouse, sample_id: str = POSITIVE_CONTROL) -> DataFrame:
    """Every analysis of one sample, compared exactly."""
    return wh.table("sample_bioinfo_analyses_qc").where(F.col("sample_id") == F.lit(sample_id))


def sample_ids(wh: Warehouse) -> DataFrame:
    """Distinct analysed sample ids numbered in ascending binary text order."""
    ids = wh.table("sample_bioinfo_analyses_qc").select("sample_id").distinct()
    return row_positions(ids, ["sample_id"]).select("position", "sample_id")


def _as_text(col: str, dtype: str):
    c = F.col(col)
    if dtype in ("bigint", "int"):
        return c.cast("string")
    # Shortest text that reads back to the same double; NaN as 'NaN'.
    return F.when(F.isnan(c), F.lit("NaN")).otherwise(c.cast("string"))


def sample_profile(wh: Warehouse, sample_id: str = POSITIVE_CONTROL) -> DataFrame:
    """Each analysis of a sample transposed to one row per measure, values as text."""
    df = sample_lookup(wh, sample_id)
    types = dict(df.dtypes)
    texts = df.select(
        *ANALYSIS_KEY, *[_as_text(m, types[m]).alias(m) for m in ANALYSIS_MEASURES]
    )
    return texts.unpivot(list(ANALYSIS_KEY), list(ANALYSIS_MEASURES), "field", "value")


def coverage_series(wh: Warehouse) -> DataFrame:
    """Day, mean coverage and percent on target of every analysis."""
    return wh.table("sample_bioinfo_analyses_qc").select(
        *ANALYSIS_KEY, "mean_coverage", "percent_on_target_reads"
    )


def concentration_series(wh: Warehouse, table: str = "extraction_qc", limit: int = 100) -> DataFrame:
    """(day, concentration) of the newest extraction or library QC rows, ranked.

    Ties on the day are broken by sample id (then library id).  The top-k is
    a distributed ``TakeOrderedAndProject``; only ``limit`` rows are ranked.
    """
    if table not in ("extraction_qc", "library_qc"):
        raise ValueError(f"no concentration series for table {table!r}")
    order = [F.col("day_id").desc(), F.col("sample_id")]
    if table == "library_qc":
        order.append(F.col("library_id"))
    top = wh.table(table).orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "sample_id", "day_id", "concentration"
    )


def control_sample_trend(wh: Warehouse, sample_id: str = POSITIVE_CONTROL) -> DataFrame:
    """Monthly analyses count, mean coverage and on-target share of the control sample."""
    return (
        sample_lookup(wh, sample_id)
        .groupBy(F.trunc("day_id", "month").alias("month"))
        .agg(
            F.count("*").alias("analyses"),
            F.avg(numeric_value("mean_coverage")).alias("mean_coverage"),
            F.avg(numeric_value("percent_on_target_reads")).alias("mean_on_target"),
        )
    )


def sample_qc_funnel(wh: Warehouse) -> DataFrame:
    """Per sample: extractions, library preparations, analyses and latest concentrations.

    Each table is aggregated per sample before the joins, so the joins see
    one row per sample and side.
    """
    ext = wh.table("extraction_qc").groupBy("sample_id").agg(
        F.count("*").alias("extractions"),
        F.max_by("concentration", "day_id").alias("last_extraction_conc"),
    )
    lib = wh.table("library_qc").groupBy("sample_id").agg(
        F.count("*").alias("libraries"),
        F.min_by(
            "concentration",
            F.struct(F.datediff(F.lit(dt.date(9999, 12, 31)), F.col("day_id")), F.col("library_id")),
        ).alias("last_library_conc"),
    )
    ana = wh.table("sample_bioinfo_analyses_qc").groupBy("sample_id").agg(
        F.count("*").alias("analyses")
    )
    return (
        ext.join(lib, "sample_id", "full")
        .join(ana, "sample_id", "full")
        .select(
            "sample_id",
            F.coalesce("extractions", F.lit(0)).alias("extractions"),
            F.coalesce("libraries", F.lit(0)).alias("libraries"),
            F.coalesce("analyses", F.lit(0)).alias("analyses"),
            "last_extraction_conc",
            "last_library_conc",
        )
    )


def approx_distinct_samples(wh: Warehouse, rsd: float = 0.02) -> DataFrame:
    """Per year and library: estimated distinct samples (HyperLogLog++) and exact analyses."""
    return (
        wh.table("sample_bioinfo_analyses_qc")
        .groupBy(F.year("day_id").alias("year"), "library_id")
        .agg(
            F.approx_count_distinct("sample_id", rsd).alias("samples"),
            F.count("*").alias("analyses"),
        )
    )
