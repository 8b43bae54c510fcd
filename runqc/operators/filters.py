"""Selections used by the reports: year, platform, protocol, model, chemistry.

Year selections are written as date ranges, which Catalyst pushes into the
Parquet scan (a ``year(day_id) = y`` predicate would not be).  ``None`` always
means "keep everything".
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runqc.functions import chemistry_label
from runqc.warehouse import Warehouse


def filter_year(df: DataFrame, year: int | str | None = None, column: str = "day_id") -> DataFrame:
    """Rows dated 1 January to 31 December of ``year``, both included."""
    if year is None:
        return df
    y = int(year)
    return df.where(F.col(column).between(dt.date(y, 1, 1), dt.date(y, 12, 31)))


def filter_year_range(df: DataFrame, first: int, last: int, column: str = "day_id") -> DataFrame:
    """Rows dated within the calendar years ``first`` to ``last``, both included."""
    return df.where(F.col(column).between(dt.date(int(first), 1, 1), dt.date(int(last), 12, 31)))


def _equal(df: DataFrame, column: str, value) -> DataFrame:
    return df if value is None else df.where(F.col(column) == F.lit(value))


def filter_platform(df: DataFrame, platform: str | None = None) -> DataFrame:
    """Runs of one platform, compared exactly."""
    return _equal(df, "platform_id", platform)


def filter_protocol(df: DataFrame, protocol: str | None) -> DataFrame:
    """Runs of one protocol (``run_description``), compared exactly."""
    return _equal(df, "run_description", protocol)


def filter_instrument_model(df: DataFrame, model: str | None) -> DataFrame:
    """Runs of one instrument model, compared exactly (a trailing space differs)."""
    return _equal(df, "instrument_model", model)


def filter_chemistry(df: DataFrame, label: str | None = None) -> DataFrame:
    """Runs whose ``"<flowcell> + <kit>"`` label equals ``label``; ``None`` keeps all runs."""
    if label is None:
        return df
    return df.where(chemistry_label() == F.lit(label))


def select_runs(
    wh: Warehouse,
    year: int | str | None = None,
    years: tuple[int, int] | None = None,
    platform: str | None = None,
    protocol: str | None = None,
    model: str | None = None,
    chemistry: str | None = None,
) -> DataFrame:
    """Stored runs narrowed to a selection; every report over runs accepts the result.

    Year, platform and protocol are stored columns, so their filters reach the
    scan.  ``model`` is the instrument's and ``chemistry`` is a
    ``"<flowcell> + <kit>"`` label; both are looked up in their small tables.
    """
    runs = filter_protocol(filter_platform(filter_year(wh.table("sequencing_run"), year), platform), protocol)
    if years is not None:
        runs = filter_year_range(runs, *years)
    if model is not None:
        instruments = filter_instrument_model(wh.dim("instruments"), model).select("instrument_id")
        runs = runs.join(instruments, "instrument_id", "left_semi")
    if chemistry is not None:
        kits = filter_chemistry(wh.dim("sequencing_chemistry"), chemistry).select("sequencing_chemistry_id")
        runs = runs.join(kits, "sequencing_chemistry_id", "left_semi")
    return runs
