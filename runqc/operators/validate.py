"""Validation and conformance of landed rows against the table specs.

Each check is a column expression or a join, so a whole landing batch is
checked in one pass; rows are never validated one at a time on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runqc.functions import blank_to_null as blank_col
from runqc.functions import parse_date, parse_double, parse_int
from runqc.schema import CALENDAR_END, CALENDAR_START, LOAD_CONTRACT, PLATFORM_IDS, TABLES
from runqc.warehouse import Warehouse

# Parsers of text fields by stored type; text columns are kept as given.
PARSERS = {"date": parse_date, "int": parse_int, "double": parse_double}

RUN_REQUIRED = ("run_id", "run_folder", "day_id", "platform_id")

BLANK_TO_NULL_SQL = """
SELECT nullif(run_id, '') AS run_id, nullif(day_id, '') AS day_id, nullif(metric_id, '') AS metric_id,
       nullif(value_number, '') AS value_number, nullif(source_file, '') AS source_file, line_no, landed_at
FROM landed_run_metrics
"""

CHECK_NOT_NULL_SQL = """
SELECT source_file, line_no, missing FROM (
  SELECT source_file, line_no,
         list_filter([CASE WHEN nullif(run_id, '') IS NULL THEN 'run_id' END,
                      CASE WHEN nullif(run_folder, '') IS NULL THEN 'run_folder' END,
                      CASE WHEN nullif(day_id, '') IS NULL THEN 'day_id' END,
                      CASE WHEN nullif(platform_id, '') IS NULL THEN 'platform_id' END], lambda x: x IS NOT NULL)
           AS missing
  FROM landed_run_info) WHERE len(missing) > 0
"""

CHECK_FOREIGN_KEYS_SQL = """
WITH l AS (SELECT source_file, line_no, nullif(instrument_id, '') AS instrument_id,
                  nullif(sequencing_chemistry_id, '') AS chem, nullif(platform_id, '') AS platform_id,
                  nullif(day_id, '') AS day_raw,
                  CASE WHEN regexp_matches(day_id, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                       THEN try_strptime(day_id, '%Y-%m-%d')::DATE END AS day
           FROM landed_run_info)
SELECT source_file, line_no, 'instrument' AS check_name, instrument_id AS value FROM l
WHERE instrument_id IS NOT NULL AND instrument_id NOT IN (SELECT instrument_id FROM instruments)
UNION ALL
SELECT source_file, line_no, 'chemistry', chem FROM l
WHERE chem IS NOT NULL AND chem NOT IN (SELECT sequencing_chemistry_id FROM sequencing_chemistry)
UNION ALL
SELECT source_file, line_no, 'platform', platform_id FROM l
WHERE platform_id IS NOT NULL AND platform_id NOT IN ('ILLUMINA', 'THERMOFISHER')
UNION ALL
SELECT source_file, line_no, 'day', day_raw FROM l
WHERE day IS NOT NULL AND (day < DATE '2020-01-01' OR day > DATE '2050-12-31')
"""


def check_contract(
    table: str,
    headers: DataFrame,
    contract: dict | None = None,
    strict: bool = False,
) -> DataFrame:
    """Verdict of the load contract for each file of a landing.

    ``headers`` has one row per file: ``source_file`` and ``header`` (array of
    column names, as read by :func:`runqc.sources.csv.read_headers`; NULL for
    a file that does not exist).  The checks run in this order and the first
    failure is the verdict: the file exists; the contract names the table;
    the table has a spec; every required column is a table column; every
    required column is in the header; no extra header when ``strict``; at
    least one header matches a table column.
    """
    contract = LOAD_CONTRACT if contract is None else contract
    if not isinstance(contract, dict):
        raise ValueError("the load contract must map table names to header lists")
    required = contract.get(table)
    spec = TABLES.get(table)
    table_cols = F.array(*[F.lit(c) for c in (spec.columns if spec else [])]).cast("array<string>")
    req = F.array(*[F.lit(c) for c in (required or [])]).cast("array<string>")
    header = F.col("header")
    missing = F.array_except(req, header)
    extra = F.array_except(header, table_cols)
    used = F.array_intersect(header, table_cols)
    bad_contract = F.array_except(req, table_cols)
    verdict = (
        F.when(header.isNull(), F.lit("missing_file"))
        .when(F.lit(required is None), F.lit("table_not_in_contract"))
        .when(F.lit(spec is None), F.lit("unknown_table"))
        .when(F.size(bad_contract) > 0, F.lit("contract_names_unknown_columns"))
        .when(F.size(missing) > 0, F.lit("missing_headers"))
        .when(F.lit(strict) & (F.size(extra) > 0), F.lit("extra_headers"))
        .when(F.size(used) == 0, F.lit("no_matching_headers"))
        .otherwise(F.lit("ok"))
    )
    return headers.select(
        "source_file",
        F.lit(table).alias("table_name"),
        verdict.alias("verdict"),
        F.when(header.isNotNull(), missing).alias("missing"),
        F.when(header.isNotNull(), extra).alias("extra"),
        F.when(header.isNotNull(), used).alias("used"),
    )


def conform_columns(df: DataFrame, table: str, strict: bool = False) -> DataFrame:
    """Keep the table's columns, in table order; extras are dropped, or refused when strict."""
    spec = TABLES[table]
    extra = [c for c in df.columns if c not in spec.columns]
    if strict and extra:
        raise ValueError(f"columns not in {table}: {', '.join(extra)}")
    return df.select(*[c for c in spec.columns if c in df.columns])


def blank_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn empty-string fields into NULL; spaces, 'NaN' and all other text stay as given."""
    text_cols = {c for c, t in df.dtypes if t == "string"}
    cols = text_cols if columns is None else set(columns) & text_cols
    return df.select(*[blank_col(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def typed_columns(table: str, columns: list[str] | None = None) -> list[tuple[str, Column, Column]]:
    """(name, parsed value, parse failed) for each column of a table, from blank-nulled text."""
    spec = TABLES[table]
    out = []
    for f in spec.schema.fields:
        if columns is not None and f.name not in columns:
            continue
        raw = blank_col(F.col(f.name))
        parser = PARSERS.get(f.dataType.simpleString())
        if parser is None:
            out.append((f.name, raw.cast(f.dataType), F.lit(False)))
        else:
            parsed = parser(raw)
            out.append((f.name, parsed, raw.isNotNull() & parsed.isNull()))
    return out


def cast_to_schema(df: DataFrame, table: str, keep: list[str] = ("source_file", "line_no")) -> DataFrame:
    """Parse landed text to the table's types; ``bad_columns`` lists values that failed.

    Blank is NULL and not an error.  Failed values are NULL.  Columns absent
    from the input are not parsed.
    """
    typed = typed_columns(table, [c for c in df.columns])
    bad = F.array_compact(F.array(*[F.when(fail, F.lit(name)) for name, _, fail in typed]))
    return df.select(
        *[F.col(k) for k in keep if k in df.columns],
        *[val.alias(name) for name, val, _ in typed],
        bad.alias("bad_columns"),
    )


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Add each table column absent from ``df``: its default, else NULL.

    Columns that are present keep their values, NULLs included.
    """
    spec = TABLES[table]
    cols = []
    for f in spec.schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name))
        else:
            default = spec.defaults.get(f.name)
            cols.append(F.lit(default).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def missing_required(columns: tuple[str, ...] = RUN_REQUIRED) -> Column:
    """Array of the required columns that are NULL or blank, in the given order."""
    return F.array_compact(
        F.array(*[F.when(blank_col(F.col(c)).isNull(), F.lit(c)) for c in columns])
    )


def check_not_null(df: DataFrame, columns: tuple[str, ...] = RUN_REQUIRED) -> DataFrame:
    """Rows missing at least one required column (blank counts as missing)."""
    return df.select("source_file", "line_no", missing_required(columns).alias("missing")).where(
        F.size("missing") > 0
    )


def in_calendar(day: Column) -> Column:
    return day.between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))


def check_foreign_keys(wh: Warehouse, df: DataFrame) -> DataFrame:
    """One row per (landed run row, failed reference): instrument, chemistry, platform or day.

    NULL and blank references pass; unparsable dates are left to the cast check.
    """
    inst = wh.dim_distinct("instruments", F.col("instrument_id").alias("_iid"))
    chem = wh.dim_distinct("sequencing_chemistry", F.col("sequencing_chemistry_id").alias("_cid"))
    rows = df.select(
        "source_file",
        "line_no",
        blank_col("instrument_id").alias("instrument_id"),
        blank_col("sequencing_chemistry_id").alias("chem"),
        blank_col("platform_id").alias("platform_id"),
        blank_col("day_id").alias("day_raw"),
    )
    rows = (
        rows.join(inst, F.col("instrument_id") == F.col("_iid"), "left")
        .join(chem, F.col("chem") == F.col("_cid"), "left")
        .withColumn("day", parse_date("day_raw"))
    )
    checks = F.array(
        F.when(F.col("instrument_id").isNotNull() & F.col("_iid").isNull(),
               F.struct(F.lit("instrument").alias("check_name"), F.col("instrument_id").alias("value"))),
        F.when(F.col("chem").isNotNull() & F.col("_cid").isNull(),
               F.struct(F.lit("chemistry").alias("check_name"), F.col("chem").alias("value"))),
        F.when(F.col("platform_id").isNotNull() & ~F.col("platform_id").isin(*PLATFORM_IDS),
               F.struct(F.lit("platform").alias("check_name"), F.col("platform_id").alias("value"))),
        F.when(F.col("day").isNotNull() & ~in_calendar(F.col("day")),
               F.struct(F.lit("day").alias("check_name"), F.col("day_raw").alias("value"))),
    )
    return rows.select("source_file", "line_no", F.explode(F.array_compact(checks)).alias("c")).select(
        "source_file", "line_no", "c.check_name", "c.value"
    )
