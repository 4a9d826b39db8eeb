"""Column builders shared by the operators.

Everything here returns a ``Column`` built from Spark SQL functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round a double the way pandas/NumPy ``round`` does.

    The value is scaled by ``10**digits`` in floating point and rounded to the
    nearest integer with halves to even (``rint``), then scaled back, so 3.125
    gives 3.12 and 1.015 gives 1.01. Spark's ``round`` rounds halves up and
    ``bround`` works on the decimal text, and both differ on such values.
    """
    scale = float(10 ** digits)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col_(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def percent(part: str | Column, whole: str | Column) -> Column:
    """``part / whole * 100``, null when ``whole`` is 0 or null."""
    return F.try_divide(col_(part).cast("double"), col_(whole).cast("double")) * F.lit(100.0)


def nan_to_null(c: str | Column) -> Column:
    """Turn a floating NaN into SQL NULL; other values pass unchanged."""
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def prefix_code_points(c: str | Column, n: int) -> Column:
    """First ``n`` Unicode code points of a string (null stays null)."""
    return F.substring(col_(c), 1, n)
