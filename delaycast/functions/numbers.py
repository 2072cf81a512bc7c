"""Text-to-number conversions for the feed's delay and train-number fields.

Feed and message values are free text ("12", " 12 ", "12.7", "12A", "", "NaN").
Three conversions are used, all JVM-side column expressions:

* :func:`strict_int`   what a typed CSV ``INT`` column accepts (the training read);
* :func:`lenient_int`  trim, cut a plain decimal fraction, else null (clustering and
  scoring);
* :func:`lenient_double` a decimal number with optional exponent, or ``NaN``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-text patterns end in \z: in Java, $ would also match before a final line break.
# Optional sign followed by ASCII digits only.
_STRICT_INT = r"^[+-]?[0-9]+\z"
# Optional sign, digits with an optional '.' fraction; at least one digit overall.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Decimal number with optional fraction and exponent.
_DECIMAL_EXP = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: White space trimmed from number text: space, tab, line feed, vertical tab,
#: form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def trim_space(c: Column | str) -> Column:
    """Remove white space (space, tab, line breaks) at both ends."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITE_SPACE))


def strict_int(c: Column | str) -> Column:
    """32-bit integer if the text is an optional sign and digits only, else null."""
    s = _col(c)
    return F.when(s.rlike(_STRICT_INT), s.try_cast("int"))


def lenient_int(c: Column | str) -> Column:
    """Integer of a plain decimal text, truncated toward zero; null otherwise.

    The text is trimmed; the fraction of ``12.7`` or ``-0.9`` is cut off (``.5`` gives
    0); ``1e2``, ``12A``, ``""`` and ``NaN`` give null, as does a value outside 32 bits.
    One regular expression validates the text; the integer part is the text before
    the point (a bare sign, as in ``-.5``, is zero) and ``try_cast`` turns an
    overflow into null.
    """
    t = trim_space(c)
    whole = F.substring_index(t, ".", 1)
    value = F.when(F.length(F.ltrim(whole, F.lit("+-"))) == 0, F.lit(0)).otherwise(whole.try_cast("int"))
    return F.when(t.rlike(_PLAIN_DECIMAL), value)


def lenient_double(c: Column | str) -> Column:
    """Double of a trimmed decimal number (fraction and exponent allowed) or ``NaN``."""
    t = trim_space(c)
    return F.when(t == F.lit("NaN"), F.lit(float("nan"))).when(
        t.rlike(_DECIMAL_EXP), t.try_cast("double")
    )
