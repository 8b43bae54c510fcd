"""Display labels of metrics, chemistries and columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runqc.schema import METRIC_DISPLAY_MAP


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def metric_label(name="metric_name", metric_id="metric_id", mapping: dict | None = None) -> Column:
    """The metric's name, else its id, replaced as a whole through ``mapping``.

    Matching is exact (case and spaces count); a name missing from the map is
    kept unchanged.
    """
    mapping = METRIC_DISPLAY_MAP if mapping is None else mapping
    base = F.coalesce(_as_col(name), _as_col(metric_id))
    if not mapping:
        return base
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, base), base)


def chemistry_label(flowcell="flowcell_name", kit="reagent_kit_name") -> Column:
    """``"<flowcell> + <kit>"``; NULL when either part is NULL."""
    return F.concat(_as_col(flowcell), F.lit(" + "), _as_col(kit))


def metric_column_name(label="metric_label", prefix: str = "m_") -> Column:
    """A safe column name for a metric label.

    Lower-cased, ``%`` read as ``pct`` and ``≥`` as ``ge``, every run of other
    characters than a-z and 0-9 made one ``_``, no ``_`` at either end.
    """
    s = F.lower(_as_col(label))
    s = F.replace(s, F.lit("%"), F.lit(" pct "))
    s = F.replace(s, F.lit("≥"), F.lit(" ge "))
    s = F.regexp_replace(s, "[^a-z0-9]+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    return F.concat(F.lit(prefix), s)


def display_labels(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Rename the columns found in ``labels`` to their display names."""
    present = {k: v for k, v in labels.items() if k in df.columns}
    return df.withColumnsRenamed(present)
