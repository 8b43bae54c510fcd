"""Column expressions shared by loaders and reports."""

from runqc.functions.labels import (
    chemistry_label,
    display_labels,
    metric_column_name,
    metric_label,
)
from runqc.functions.parsing import (
    blank_to_null,
    numeric_value,
    parse_date,
    parse_double,
    parse_int,
    round_metric,
)

__all__ = [
    "blank_to_null",
    "chemistry_label",
    "display_labels",
    "metric_column_name",
    "metric_label",
    "numeric_value",
    "parse_date",
    "parse_double",
    "parse_int",
    "round_metric",
]
