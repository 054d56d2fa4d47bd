"""Parsing of the date formats found in raw extracts, readings and requests.

A date is accepted only when the text has exactly one of the expected shapes and names a
real calendar day; anything else becomes NULL instead of raising. Once the shape is checked,
the text is rewritten as year-month-day and cast, which is cheaper than pattern parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bedcast.functions.text import strip_ws

# Shapes of occupancy dates in the yearly extracts: ISO day with an optional midnight time,
# or month/day/year with one- or two-digit month and day.
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00)?$"
US_DAY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
US_DAY_PARTS = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
# Reading dates: year, then one- or two-digit month and day, separated by hyphens.
LOOSE_ISO_DAY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
STRICT_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def extract_date(c: Column) -> Column:
    """Occupancy date of an extract line: ``yyyy-MM-dd[T00:00:00]`` or ``M/d/yyyy``."""
    t = strip_ws(c)
    return (
        F.when(t.rlike(ISO_DAY), F.substring(t, 1, 10).try_cast("date"))
        .when(t.rlike(US_DAY), F.regexp_replace(t, US_DAY_PARTS, "$3-$1-$2").try_cast("date"))
    )


def reading_date(c: Column) -> Column:
    """Night of an operator reading: ``yyyy-M-d``."""
    t = strip_ws(c)
    return F.when(t.rlike(LOOSE_ISO_DAY), t.try_cast("date"))


def iso_date(c: Column) -> Column:
    """A strict ``yyyy-MM-dd`` day (text is trimmed first)."""
    t = strip_ws(c)
    return F.when(t.rlike(STRICT_ISO_DAY), t.try_cast("date"))
