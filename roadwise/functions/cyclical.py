"""Cyclical encodings of a wall-clock time.

Month, day of month and hour become sine and cosine pairs of ``2*pi*(m-1)/11``,
``2*pi*(d-1)/30`` and ``2*pi*h/23``. These periods are one less than the calendar's,
so January and December, day 1 and day 31, hour 0 and hour 23 encode alike; other
periods can be passed in.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Periods of month, day and hour, as the trained models expect them.
DEFAULT_PERIODS = (11, 30, 23)


def cyclical_columns(ts: Column, periods: tuple[int, int, int] = DEFAULT_PERIODS) -> dict[str, Column]:
    """``year_num`` and sine/cosine of month, day of month and hour of ``ts``; null gives null."""
    month_period, day_period, hour_period = periods
    two_pi = 2.0 * math.pi
    month = (F.month(ts) - F.lit(1)).cast("double") * F.lit(two_pi / month_period)
    day = (F.dayofmonth(ts) - F.lit(1)).cast("double") * F.lit(two_pi / day_period)
    hour = F.hour(ts).cast("double") * F.lit(two_pi / hour_period)
    return {
        "year_num": F.year(ts).cast("double"),
        "month_sin": F.sin(month),
        "month_cos": F.cos(month),
        "day_sin": F.sin(day),
        "day_cos": F.cos(day),
        "hour_sin": F.sin(hour),
        "hour_cos": F.cos(hour),
    }
