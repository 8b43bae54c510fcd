"""Joined views of runs with their dimensions.

Runs and metrics are the fact tables; instruments, chemistries and metric
definitions are small dimensions.  Every view joins a fact to size-checked
broadcast dimensions, so the fact side is never shuffled for these joins and
filters on run columns still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runqc.warehouse import Warehouse

RUN_COLUMNS = (
    "run_id",
    "day_id",
    "run_description",
    "instrument_id",
    "platform_id",
    "sequencing_chemistry_id",
    "num_cycles",
    "num_samples",
)


def runs_with_instruments(wh: Warehouse, runs: DataFrame | None = None) -> DataFrame:
    """Runs inner-joined to their instruments; the run's platform wins.

    Runs with a NULL or unknown instrument drop out.
    """
    runs = wh.table("sequencing_run") if runs is None else runs
    inst = wh.dim("instruments").select(
        "instrument_id", "instrument_name", "instrument_model", "instrument_type"
    )
    return runs.join(inst, "instrument_id", "inner").select(
        *RUN_COLUMNS, "instrument_name", "instrument_model", "instrument_type"
    )


def runs_with_chemistry(wh: Warehouse, runs: DataFrame | None = None) -> DataFrame:
    """Runs with all chemistry columns and the instrument name.

    ``instrument_model`` is the chemistry's; part numbers are the run's.
    Runs with a NULL or unknown chemistry or instrument drop out.
    """
    runs = wh.table("sequencing_run") if runs is None else runs
    chem = wh.dim("sequencing_chemistry").select(
        "sequencing_chemistry_id", "flowcell_name", "reagent_kit_name", "instrument_model"
    )
    inst = wh.dim("instruments").select("instrument_id", "instrument_name")
    return (
        runs.join(chem, "sequencing_chemistry_id", "inner")
        .join(inst, "instrument_id", "inner")
        .select(
            "run_id",
            "day_id",
            "run_description",
            "platform_id",
            "instrument_id",
            "sequencing_chemistry_id",
            "flowcell_part_number",
            "reagent_kit_part_number",
            "flowcell_name",
            "reagent_kit_name",
            "instrument_model",
            "instrument_name",
            "num_cycles",
            "num_samples",
        )
    )


def protocol_runs(wh: Warehouse, runs: DataFrame | None = None) -> DataFrame:
    """Runs with the instrument's model and name, flowcell name and kit name.

    The protocol of a run is its ``run_description``.
    """
    runs = wh.table("sequencing_run") if runs is None else runs
    chem = wh.dim("sequencing_chemistry").select(
        "sequencing_chemistry_id", "flowcell_name", "reagent_kit_name"
    )
    inst = wh.dim("instruments").select("instrument_id", "instrument_name", "instrument_model")
    return (
        runs.join(inst, "instrument_id", "inner")
        .join(chem, "sequencing_chemistry_id", "inner")
        .select(
            "run_id",
            "day_id",
            "run_description",
            "platform_id",
            "instrument_id",
            "sequencing_chemistry_id",
            "instrument_model",
            "instrument_name",
            "flowcell_name",
            "reagent_kit_name",
            "num_cycles",
            "num_samples",
        )
    )


def metrics_with_definitions(wh: Warehouse, metrics: DataFrame | None = None) -> DataFrame:
    """Every stored metric row, or each of ``metrics``, with its definition's name, unit and platform.

    Undefined metrics keep their row with NULL definition columns.
    """
    defs = wh.dim("qc_metric_definitions").select(
        "metric_id", "metric_name", "unit", F.col("platform_id").alias("metric_platform_id")
    )
    metrics = wh.table("sequencing_qc_metrics") if metrics is None else metrics
    return metrics.join(defs, "metric_id", "left").select(
        "run_id", "day_id", "metric_id", "value_number", "metric_name", "unit", "metric_platform_id"
    )


def sequencer_history(wh: Warehouse, model: str | None = None) -> DataFrame:
    """Legacy wide QC rows with chemistry, instrument and run register.

    Inner joins throughout; ``instrument_model`` is the chemistry's and the part
    numbers are the legacy row's.  ``model`` keeps one instrument model,
    compared exactly.
    """
    chem = wh.dim("sequencing_chemistry").select(
        "sequencing_chemistry_id", "flowcell_name", "reagent_kit_name", "instrument_model"
    )
    if model is not None:
        chem = chem.where(F.col("instrument_model") == F.lit(model))
    inst = wh.dim("instruments").select("instrument_id", "instrument_name")
    register = wh.table("runs").select("run_id", "run_description", "run_type")
    legacy = wh.table("sequencing_qc")
    return (
        legacy.join(chem, "sequencing_chemistry_id", "inner")
        .join(inst, "instrument_id", "inner")
        .join(register, "run_id", "inner")
    )
