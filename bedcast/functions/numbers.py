"""Numbers typed by people: decimal text and the rounding rules of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bedcast.functions.text import strip_ws

# Optional minus sign, digits, optional fraction.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"


def decimal_value(c: Column) -> Column:
    """The value of trimmed decimal text as a double, NULL for anything else."""
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.cast("double"))


def truncated_count(c: Column) -> Column:
    """Decimal text truncated toward zero, as a whole number (negatives kept)."""
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_TEXT), F.regexp_replace(t, r"\..*$", "").try_cast("bigint"))


def positive_count(c: Column) -> Column:
    """Decimal text whose truncation is above zero, truncated; NULL otherwise."""
    n = truncated_count(c)
    return F.when(n > 0, n)


def round_even(x: Column, digits: int = 0) -> Column:
    """Round half to even after scaling by ``10 ** digits`` (the NumPy rule)."""
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def round_half_up(x: Column) -> Column:
    """Whole number, halves up (``floor(x + 0.5)``), as the dashboards round percentages."""
    return F.floor(x + F.lit(0.5))


def round_half_away(x: Column, digits: int = 1) -> Column:
    """Round halves away from zero at ``digits`` decimals, on the decimal value of ``x``."""
    return F.round(x, digits)
