"""Loading CSV files of a drop folder into any warehouse table."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runqc.operators import ingest
from runqc.operators.validate import check_contract
from runqc.schema import TABLES
from runqc.session import checkpointed
from runqc.sources.csv import list_files, parse_csv_texts, read_headers, relative_path, scan_csv
from runqc.warehouse import Warehouse


def read_contract(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The load contract of a JSON file: an object of table names and lists of required headers."""
    contract = json.loads(spark.read.text(path, wholetext=True).first()[0])
    if not isinstance(contract, dict):
        raise ValueError(f"{path} must hold a JSON object of table names and header lists")
    return contract


def load_csv(
    wh: Warehouse,
    table: str,
    paths: list[str],
    contract: dict | str | None = None,
    strict: bool = False,
    root: str | None = None,
) -> DataFrame:
    """Check the load contract of every file, then scan and load them into ``table``.

    ``contract`` is a mapping or the path of a JSON file.  Any file failing it
    refuses the whole load with a ``ValueError`` naming the files and verdicts;
    nothing is written then.  Returns the per-row outcome of the load.
    """
    spark = wh.spark
    if isinstance(contract, str):
        contract = read_contract(spark, contract)
    verdicts = check_contract(table, read_headers(spark, paths), contract, strict)
    bad = verdicts.where(F.col("verdict") != "ok").select("source_file", "verdict").collect()
    if bad:
        listed = "; ".join(f"{r['source_file']}: {r['verdict']}" for r in bad)
        raise ValueError(f"load of {table} refused: {listed}")
    rows = scan_csv(spark, paths, root=root)
    return ingest.load_table(wh, table, rows, strict)


def load_table_files(wh: Warehouse, files: DataFrame, contract: dict | str) -> DataFrame:
    """Load CSV files, given as text, into the tables that they are meant for.

    ``files`` has source_file, target_table and content, one row per file;
    ``contract`` is a mapping or the path of a JSON file.  Each file is judged by
    itself: ``no_contract`` if the contract doesn't name its table,
    ``missing_header`` if it lacks a required column, else ``loaded``.  Rows of
    loaded files go through :func:`runqc.operators.ingest.load_table`, all files
    of a table at once.  Columns that a file lacks take their defaults.
    Returns per file its verdict and the rows read, inserted, duplicate and rejected.
    """
    spark = wh.spark
    if isinstance(contract, str):
        contract = read_contract(spark, contract)
    rows = checkpointed(parse_csv_texts(files), "parsed-files")
    required = spark.createDataFrame(list(contract.items()), "target_table string, required array<string>")
    verdict = (
        F.when(F.col("required").isNull(), "no_contract")
        .when(F.size(F.array_except("required", F.map_keys("fields"))) > 0, "missing_header")
        .otherwise("loaded")
    )
    headers = rows.where("line_no = 0").join(files.select("source_file", "target_table"), "source_file")
    verdicts = headers.join(F.broadcast(required), "target_table", "left").select("source_file", "target_table", verdict.alias("verdict"))
    verdicts = checkpointed(verdicts, "verdicts")

    outcomes = []
    for table in contract:
        spec = TABLES[table]
        chosen = verdicts.where((F.col("target_table") == table) & (F.col("verdict") == "loaded"))
        if chosen.isEmpty():
            continue
        cells = [
            F.when(F.map_contains_key("fields", c), F.col("fields")[c]).otherwise(F.lit(spec.defaults.get(c))).alias(c)
            for c in spec.columns
        ]
        landed = rows.where("line_no > 0").join(chosen, "source_file", "left_semi").select("source_file", "line_no", *cells)
        outcomes.append(ingest.load_table(wh, table, landed))
    if not outcomes:
        outcomes = [spark.createDataFrame([], "source_file string, line_no int, status string, reason string")]
    counts = reduce(DataFrame.unionByName, outcomes).groupBy("source_file").agg(
        F.count("*").alias("rows_read"),
        *[F.count_if(F.col("status") == status).alias(status) for status in ("inserted", "duplicate", "rejected")],
    )
    return verdicts.join(counts, "source_file", "left").na.fill(0, ["rows_read", "inserted", "duplicate", "rejected"])


def load_drop_folder(wh: Warehouse, folder: str) -> DataFrame:
    """Load a drop folder: every ``*-sequencing-info.csv`` file, then the metrics files paired with it.

    Files are found recursively and scanned by their own headers; a file's
    modification time is its arrival time.  Metrics files whose info file is
    not in the same folder under the same prefix are reported as skipped.
    Returns the per-row outcome of :func:`runqc.operators.ingest.load_run_folder`.
    """
    spark = wh.spark
    info_files = list_files(spark, folder, "*-sequencing-info.csv")
    metric_files = list_files(spark, folder, "*-sequencing-metrics.csv")

    def scan(files: list[str], columns: list[str]) -> DataFrame:
        if files:
            return scan_csv(spark, files, root=folder, with_arrival=True)
        text = "".join(f"{c} string, " for c in columns)
        return spark.createDataFrame([], f"{text}source_file string, line_no int, landed_at timestamp")

    info = scan(info_files, ingest.RUN_TEXT)
    # An info file without rows still pairs with its metrics.
    named = spark.createDataFrame([(path,) for path in info_files], "path string")
    named = named.select(relative_path(F.col("path"), folder).alias("source_file"))
    return ingest.load_run_folder(wh, info, scan(metric_files, ingest.METRIC_TEXT), named)


def load_summary(outcome: DataFrame) -> DataFrame:
    """Rows read, inserted, duplicate and rejected per source file of a load."""
    return ingest.load_report(outcome.withColumn("table_name", F.lit("table")))
