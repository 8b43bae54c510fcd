"""Strict text-to-value parsing for landed CSV fields.

Spark's own casts are lenient (``try_cast`` reads ``'2026'`` as a date and
``'1d'`` as a double), so each parser first checks the text's shape with a
pattern and only then casts.  A parser returns NULL for text it refuses;
callers tell a refused value from a missing one by the input being non-NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# yyyy-MM-dd only; the calendar check happens in the cast.
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Optional spaces, optional sign, digits, optional spaces.
_INT_SHAPE = r"^\s*[+-]?[0-9]+\s*$"
# Optional spaces, sign, digits with an optional fraction, optional exponent.
_DOUBLE_SHAPE = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_NAN_SHAPE = r"^\s*(?i:nan)\s*$"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """An empty string becomes NULL; every other value, spaces included, is kept."""
    c = _as_col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def parse_date(c) -> Column:
    """``yyyy-MM-dd`` naming a real date, else NULL."""
    c = _as_col(c)
    return F.when(c.rlike(_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_int(c) -> Column:
    """A signed decimal integer within the 32-bit range, spaces around allowed, else NULL."""
    c = _as_col(c)
    digits = F.regexp_replace(c, r"\s+", "")
    wide = digits.try_cast("decimal(38,0)")
    ok = c.rlike(_INT_SHAPE) & wide.between(INT_MIN, INT_MAX)
    return F.when(ok, wide.cast("int"))


def parse_double(c) -> Column:
    """A decimal number (optional exponent) or NaN in any case, spaces around allowed."""
    c = _as_col(c)
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return (
        F.when(c.rlike(_NAN_SHAPE), F.lit(float("nan")))
        .when(c.rlike(_DOUBLE_SHAPE), trimmed.try_cast("double"))
    )


def numeric_value(c) -> Column:
    """NaN and text that is no number read as missing, so aggregates skip them."""
    c = _as_col(c).try_cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


def round_metric(c, digits: int = 2) -> Column:
    """Round half to even at ``digits`` decimals by scaling (1.015 gives 1.01)."""
    scale = 10.0**digits
    return F.rint(_as_col(c) * F.lit(scale)) / F.lit(scale)
