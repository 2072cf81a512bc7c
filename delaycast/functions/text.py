"""Text helpers: empty-for-null, station-name normalisation, UTF-16 ordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_if_null(c: Column | str) -> Column:
    """The text, or ``""`` where it is null (as a CSV reader yields empty fields)."""
    return F.coalesce(_col(c), F.lit(""))


def normalise_station(c: Column | str) -> Column:
    """Spelling-insensitive form of a station name.

    Trim white space at both ends, turn each hyphen into a space, collapse runs of
    white space into one space and upper-case with Unicode rules.  White space is
    Unicode white space, so a no-break space counts.
    """
    s = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    s = F.regexp_replace(s, "-", " ")
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    return F.upper(s)


def utf16_order_key(c: Column | str) -> Column:
    """Binary key that sorts text in UTF-16 code-unit order.

    Spark orders strings by UTF-8 bytes (code points); MLlib's label indexes break
    frequency ties by Java string order, which is UTF-16 code units.  Big-endian
    UTF-16 bytes compared unsigned give exactly that order.
    """
    return F.encode(_col(c), "UTF-16BE")
