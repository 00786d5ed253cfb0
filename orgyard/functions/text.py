"""Column expressions for text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a text value: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\v"

# An integer field: optional sign, then base-10 digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Text with leading and trailing white space removed (null stays null)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c) -> Column:
    """Trimmed text, with an empty result turned into null."""
    t = trimmed(c)
    return F.when(t == F.lit(""), F.lit(None).cast("string")).otherwise(t)


def upper_prefix_match(c, prefix: str) -> Column:
    """True when the full Unicode upper-case form of trimmed ``c`` begins with
    the upper-case form of ``prefix``.  Null text never matches.

    Spark's ``upper`` applies the full case mapping (``'ǰ'`` becomes ``'J'``
    plus a combining caron, ``'ß'`` becomes ``'SS'``), so the test stays a
    JVM-side expression.
    """
    upper_text = F.upper(trimmed(c))
    return F.coalesce(upper_text.startswith(F.upper(F.lit(prefix))), F.lit(False))


def parse_long(c) -> Column:
    """Parse trimmed text as a 64-bit integer; null when it is not one.

    Accepts an optional sign and base-10 digits only; values outside the
    64-bit range give null instead of failing the job.
    """
    t = trimmed(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def is_integer_text(c) -> Column:
    """True when trimmed ``c`` is an integer that fits in 64 bits."""
    return parse_long(c).isNotNull()
