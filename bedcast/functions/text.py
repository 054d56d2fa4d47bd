"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# ASCII white space: space, tab, line feed, carriage return, vertical tab, form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only removes spaces)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def blank_to_null(c: Column) -> Column:
    """Trimmed text, or NULL when nothing is left."""
    t = strip_ws(c)
    return F.when(F.length(t) > 0, t)


def fsa_from_postal(c: Column) -> Column:
    """Forward sortation area: the first three characters of a postal code, upper-cased.

    White space around the code is removed first; a null or empty code has no FSA.
    """
    t = strip_ws(c)
    return F.when(F.length(t) > 0, F.upper(F.substring(t, 1, 3)))


# A postal code written inside an address: letter, digit, letter, optional white space,
# digit, letter, digit.
EMBEDDED_POSTAL_CODE = r"([A-Z][0-9][A-Z])\s?[0-9][A-Z][0-9]"


def fsa_from_address(c: Column) -> Column:
    """The FSA of the first postal code embedded in an upper-cased address, else NULL."""
    return F.nullif(F.regexp_extract(F.upper(c), EMBEDDED_POSTAL_CODE, 1), F.lit(""))
