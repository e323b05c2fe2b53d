"""Exact percentage expressions.

Percentages are rounded half-up to two decimals with integer arithmetic, so that a tie
such as 201 of 20,000 (1.005 %) gives 1.01 rather than the 1.0 that binary floating
point would give.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwise.schema import HIGH_SEVERITY


def percent_half_up(part: Column, whole: Column) -> Column:
    """``round(100 * part / whole, 2)`` rounded half-up, as a double; null when whole is 0."""
    part = part.cast("long")
    whole = whole.cast("long")
    hundredths = F.call_function("div", F.lit(20000) * part + whole, F.lit(2) * whole)
    return F.when(whole > 0, hundredths.cast("double") / F.lit(100.0))


def high_severity_count(severity: str = "severity", threshold: int = HIGH_SEVERITY) -> Column:
    """Rows whose severity is at least ``threshold``; a null severity does not count."""
    return F.count_if(F.col(severity) >= F.lit(threshold))
