"""Table specifications of the QC warehouse.

Every stored table is described once here: its Spark schema, its key, its
NOT NULL columns, its column defaults and its foreign keys.  Loaders,
validators, snapshots and reports all read these specs instead of repeating
column lists.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType,
    "date": T.DateType,
    "int": T.IntegerType,
    "bigint": T.LongType,
    "double": T.DoubleType,
    "boolean": T.BooleanType,
    "timestamp": T.TimestampType,
}


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``columns`` of one table to ``ref_columns`` of ``ref_table``."""

    columns: tuple[str, ...]
    ref_table: str
    ref_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    name: str
    ddl: str
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def schema(self) -> T.StructType:
        fields = []
        for part in self.ddl.split(","):
            name, type_name = part.split()
            fields.append(T.StructField(name, _TYPES[type_name](), True))
        return T.StructType(fields)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> tuple[str, ...]:
        """Key columns first, then the other NOT NULL columns, without repeats."""
        out: list[str] = []
        for c in self.columns:
            if (c in self.key or c in self.not_null) and c not in out:
                out.append(c)
        return tuple(out)


# Calendar span of the day dimension, both ends included.
CALENDAR_START = _dt.date(2020, 1, 1)
CALENDAR_END = _dt.date(2050, 12, 31)

# Platform ids a run may name, exactly as stored (case and spaces matter).
PLATFORM_IDS = ("ILLUMINA", "THERMOFISHER")

# Seed rows of sequencing_platforms: (platform_id, platform_name).
SEED_PLATFORMS = [
    ("ILLUMINA", "Illumina"),
    ("THERMOFISHER", "Thermo Fisher (Ion Torrent)"),
]

# Seed metric definitions: (metric_id, metric_name, platform_id, unit, description).
# All have scope 'run' and value_type 'number'.
SEED_METRICS = [
    ("ION_READS_TOTAL", "Total reads", "THERMOFISHER", "reads", "Total reads produced"),
    ("ION_READ_LENGTH_MEAN", "Mean read length", "THERMOFISHER", "bp", "Average read length"),
    ("ION_Q20_BASES_PCT", "% bases >= Q20", "THERMOFISHER", "%", "Percent bases with Q>=20"),
    ("ION_LOADING_PCT", "Loading %", "THERMOFISHER", "%", "Chip loading percentage"),
    ("ION_THROUGHPUT_MB", "Throughput", "THERMOFISHER", "Mb", "Total bases in Mb"),
    ("CLUSTER_DENSITY", "Cluster density", "ILLUMINA", "k/mm2", "Cluster density"),
    ("CLUSTER_PF_PCT", "% Clusters Passing Filter", "ILLUMINA", "%", "Percent clusters passing filter"),
    ("Q30_PCT", "% Bases >= Q30", "ILLUMINA", "%", "Percent bases with Q>=30"),
    ("YIELD", "Yield", "ILLUMINA", "GB", "Total yield"),
    ("PHIX_ALIGNED_PCT", "% PhiX aligned", "ILLUMINA", "%", "Percent PhiX aligned"),
]

# Seed rows of schema_metadata: (key, value).
SEED_METADATA = [
    ("schema_name", "runqc warehouse"),
    ("schema_version", "1.1-multiplatform"),
]

# Display labels of metric names: a metric whose name equals a key, exactly,
# is shown under the value.  Keys are raw instrument-export names.
METRIC_DISPLAY_MAP = {
    "cluster_density": "Cluster Density (K/mm²)",
    "cluster_pf": "% PF Clusters",
    "q30": "% Q30 Reads",
    "yield": "Yield (Gb)",
    "percent_phix_aligned": "% PhiX Aligned",
    "total_reads": "Total Reads",
    "mean_read_length": "Mean Read Length (bp)",
    "q20_bases_pct": "% Bases ≥ Q20",
    "loading_pct": "Loading %",
    "throughput_mb": "Throughput (Mb)",
}

# Display names of run columns.
RUN_COLUMN_LABELS = {
    "run_id": "Run ID",
    "run_description": "Run Description",
    "run_folder": "Run Folder",
    "day_id": "Day ID",
    "instrument_id": "Instrument ID",
    "instrument_model": "Instrument Model",
    "instrument_name": "Instrument Name",
    "platform_id": "Platform",
    "sequencing_chemistry_id": "Sequencing Chemistry ID",
    "flowcell_part_number": "Flowcell Part Number",
    "flowcell_name": "Flowcell Name",
    "reagent_kit_part_number": "Reagent Kit Part Number",
    "reagent_kit_name": "Reagent Kit Name",
    "num_samples": "Number of Samples",
    "num_cycles": "Number of Cycles",
}

# Display names of sample columns.
SAMPLE_COLUMN_LABELS = {
    "sample_id": "Sample ID",
    "sex": "Reported Sex",
    "virtual_panel": "Virtual Panel",
    "mean_coverage": "Mean Coverage",
    "cov_20x": "Coverage 20x (%)",
    "cov_38x": "Coverage 38x (%)",
    "percent_on_target_reads": "Percent On Target Reads (%)",
    "coverage_uniformity": "Coverage Uniformity (%)",
}

RUN_KEY = ForeignKey(("run_id", "day_id"), "sequencing_run", ("run_id", "day_id"))

TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in [
        TableSpec(
            "sequencing_platforms",
            "platform_id string, platform_name string",
            key=("platform_id",),
            not_null=("platform_name",),
        ),
        TableSpec(
            "instruments",
            "instrument_id string, instrument_name string, instrument_model string, "
            "instrument_type string, platform_id string",
            key=("instrument_id",),
            foreign_keys=(ForeignKey(("platform_id",), "sequencing_platforms", ("platform_id",)),),
        ),
        TableSpec(
            "sequencing_chemistry",
            "sequencing_chemistry_id string, flowcell_name string, flowcell_part_number string, "
            "reagent_kit_name string, reagent_kit_part_number string, instrument_model string",
            key=("sequencing_chemistry_id",),
        ),
        TableSpec(
            "protocols",
            "protocol_id string, protocol_name string, protocol_type string, description string",
            key=("protocol_id",),
        ),
        TableSpec("day", "day_id date, operator string", key=("day_id",)),
        TableSpec(
            "sequencing_run",
            "run_id string, run_folder string, run_description string, day_id date, "
            "instrument_id string, platform_id string, sequencing_chemistry_id string, "
            "flowcell_part_number string, reagent_kit_part_number string, num_cycles int, "
            "num_samples int",
            key=("run_id", "day_id"),
            not_null=("run_folder", "platform_id"),
            foreign_keys=(
                ForeignKey(("day_id",), "day", ("day_id",)),
                ForeignKey(("instrument_id",), "instruments", ("instrument_id",)),
                ForeignKey(("platform_id",), "sequencing_platforms", ("platform_id",)),
                ForeignKey(
                    ("sequencing_chemistry_id",), "sequencing_chemistry", ("sequencing_chemistry_id",)
                ),
            ),
        ),
        TableSpec(
            "qc_metric_definitions",
            "metric_id string, metric_name string, scope string, unit string, value_type string, "
            "platform_id string, description string",
            key=("metric_id",),
            not_null=("metric_name", "scope", "value_type"),
            defaults={"scope": "run", "value_type": "number"},
            foreign_keys=(ForeignKey(("platform_id",), "sequencing_platforms", ("platform_id",)),),
        ),
        TableSpec(
            "sequencing_qc_metrics",
            "run_id string, day_id date, metric_id string, value_number double",
            key=("run_id", "day_id", "metric_id"),
            foreign_keys=(
                RUN_KEY,
                ForeignKey(("metric_id",), "qc_metric_definitions", ("metric_id",)),
            ),
        ),
        TableSpec("schema_metadata", "key string, value string", key=("key",)),
        TableSpec(
            "samples", "sample_id string, sex string, virtual_panel string", key=("sample_id",)
        ),
        TableSpec(
            "library",
            "library_id string, library_name string, library_version string, library_type string",
            key=("library_id",),
        ),
        TableSpec(
            "extraction_qc",
            "sample_id string, day_id date, concentration double, a260_a280_ratio double, "
            "a260_a230_ratio double",
            key=("sample_id", "day_id"),
        ),
        TableSpec(
            "library_qc",
            "sample_id string, library_id string, day_id date, concentration double, "
            "fragment_size double",
            key=("sample_id", "library_id", "day_id"),
        ),
        TableSpec(
            "sample_bioinfo_analyses_qc",
            "sample_id string, run_id string, library_id string, day_id date, "
            "total_reads_r1 bigint, total_duplicated_reads_r1 bigint, gc_content_r1 double, "
            "total_reads_r2 bigint, total_duplicated_reads_r2 bigint, gc_content_r2 double, "
            "total_sequences bigint, reads_mapped bigint, reads_unmapped bigint, "
            "reads_duplicated bigint, reads_mq0 bigint, average_length double, "
            "insert_size_average double, mean_coverage double, cov_20x double, cov_38x double, "
            "percent_on_target_reads double, coverage_uniformity double",
            key=("sample_id", "run_id", "library_id", "day_id"),
        ),
        TableSpec(
            "runs", "run_id string, run_description string, run_type string", key=("run_id",)
        ),
        TableSpec(
            "sequencing_qc",
            "run_id string, day_id date, instrument_id string, sequencing_chemistry_id string, "
            "flowcell_part_number string, reagent_kit_part_number string, num_cycles int, "
            "num_samples int, q30 double, yield_gb double",
            key=("run_id", "day_id"),
        ),
    ]
}

# Tables a user may browse by name.
BROWSABLE_TABLES = (
    "sequencing_platforms",
    "instruments",
    "sequencing_chemistry",
    "protocols",
    "day",
    "sequencing_run",
    "qc_metric_definitions",
    "sequencing_qc_metrics",
    "schema_metadata",
    "samples",
    "library",
    "extraction_qc",
    "library_qc",
    "sample_bioinfo_analyses_qc",
)

# Parents before children: the order in which tables are restored or loaded.
LOAD_ORDER = (
    "sequencing_platforms",
    "day",
    "instruments",
    "sequencing_chemistry",
    "protocols",
    "qc_metric_definitions",
    "schema_metadata",
    "samples",
    "library",
    "runs",
    "sequencing_run",
    "sequencing_qc_metrics",
    "extraction_qc",
    "library_qc",
    "sample_bioinfo_analyses_qc",
    "sequencing_qc",
)

# The load contract: per table, the headers a CSV file must carry.  All columns
# are asked for, but for the tables that may leave some out.
LOAD_CONTRACT = {name: list(spec.columns) for name, spec in TABLES.items()} | {
    "samples": ["sample_id", "sex", "virtual_panel"],
    "runs": ["run_id", "run_description", "run_type"],
    "instruments": ["instrument_id", "instrument_name", "instrument_type"],
    "library": ["library_id", "library_name", "library_version", "library_type"],
    "protocols": ["protocol_id", "protocol_name", "protocol_type", "description"],
    "extraction_qc": ["sample_id", "day_id", "concentration", "a260_a280_ratio", "a260_a230_ratio"],
    "library_qc": ["sample_id", "library_id", "day_id", "concentration", "fragment_size"],
}

# Measure columns of a sample analysis, in table order.
ANALYSIS_KEY = ("sample_id", "run_id", "library_id", "day_id")
ANALYSIS_MEASURES = tuple(
    c for c in TABLES["sample_bioinfo_analyses_qc"].columns if c not in ANALYSIS_KEY
)

# Columns of a landed file besides the table's own: where and when it arrived.
LANDING_COLUMNS = ("source_file", "line_no", "landed_at")
