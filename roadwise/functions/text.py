"""Column expressions for raw text values: white space, missing-value tokens, number shapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space around a value: the Unicode White_Space set
# plus the information separators U+001C-U+001F, i.e. what Python's str.strip removes.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Exact raw values (matched before trimming, case-sensitive) read as missing by the
# cleaning job; the empty string is one of them.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# A plain decimal: optional sign, digits, optionally a point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Numbers as a typed load accepts them: plain or scientific decimals, NaN and infinity.
LOADABLE_DOUBLE = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(?i:nan|inf|infinity))$"
LOADABLE_INT = r"^[+-]?[0-9]+$"
# Wall-clock time text, with an optional fraction of a second.
LOADABLE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (the ``WHITESPACE`` set)."""
    return F.btrim(c, F.lit(WHITESPACE))


def strip_or_null(c: Column) -> Column:
    """Trim white space; a value left empty becomes null."""
    return F.nullif(strip_ws(c), F.lit(""))


def exact_boolean(c: Column) -> Column:
    """Exactly 'True' is true and exactly 'False' is false; anything else is null."""
    return F.when(c == F.lit("True"), F.lit(True)).when(c == F.lit("False"), F.lit(False))


def plain_decimal_in_range(c: Column, low: float, high: float) -> Column:
    """True when the text is a plain decimal whose value lies in [low, high]."""
    value = F.when(c.rlike(PLAIN_DECIMAL), c).try_cast("double")
    return F.coalesce(value.between(F.lit(low), F.lit(high)), F.lit(False))
