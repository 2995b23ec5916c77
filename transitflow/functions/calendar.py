"""Calendar fields derived from an event timestamp (session time zone UTC).

Two weekday conventions are used by the operators and both are kept:
``day_of_week`` counts 1 = Sunday .. 7 = Saturday, ``weekday`` counts
0 = Monday .. 6 = Sunday.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours of day (UTC) that count as rush hour.
RUSH_HOURS = (7, 8, 9, 17, 18, 19)

# Dayparts of the time-of-day networks: half-open hour ranges, night wraps
# around midnight.
DAYPARTS = ("morning_rush", "midday", "evening_rush", "night")


def _c(ts) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def hour(ts) -> Column:
    return F.hour(_c(ts))


def weekday(ts) -> Column:
    """0 = Monday .. 6 = Sunday."""
    return F.weekday(_c(ts))


def day_of_week(ts) -> Column:
    """1 = Sunday .. 7 = Saturday."""
    return F.dayofweek(_c(ts))


def is_weekend(ts) -> Column:
    return weekday(ts) >= 5


def is_rush_hour(ts) -> Column:
    return hour(ts).isin(*RUSH_HOURS)


def season(ts) -> Column:
    m = F.month(_c(ts))
    return (
        F.when(m.isin(12, 1, 2), "winter")
        .when(m.isin(3, 4, 5), "spring")
        .when(m.isin(6, 7, 8), "summer")
        .otherwise("autumn")
    )


def calendar_columns(ts="ts") -> dict[str, Column]:
    """Year .. season fields of one timestamp, as a ``withColumns`` map."""
    t = _c(ts)
    return {
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "hour": F.hour(t),
        "minute": F.minute(t),
        "day_of_week": day_of_week(t),
        "weekday": weekday(t),
        "day_of_year": F.dayofyear(t),
        "week_of_year": F.weekofyear(t),
        "is_weekend": is_weekend(t).cast("int"),
        "is_rush_hour": is_rush_hour(t).cast("int"),
        "season": season(t),
    }


def daypart(ts="ts") -> Column:
    h = hour(ts)
    return (
        F.when((h >= 7) & (h < 10), "morning_rush")
        .when((h >= 10) & (h < 16), "midday")
        .when((h >= 16) & (h < 20), "evening_rush")
        .otherwise("night")
    )


def cyclical_columns(ts="ts", with_month: bool = True) -> dict[str, Column]:
    """Sine/cosine encodings of hour, weekday and month plus two flags."""
    t = _c(ts)
    h = F.hour(t).cast("double")
    w = weekday(t).cast("double")
    two_pi = 2.0 * math.pi
    cols = {
        "hour_sin": F.sin(h * two_pi / 24.0),
        "hour_cos": F.cos(h * two_pi / 24.0),
        "dow_sin": F.sin(w * two_pi / 7.0),
        "dow_cos": F.cos(w * two_pi / 7.0),
    }
    if with_month:
        m = F.month(t).cast("double")
        cols["month_sin"] = F.sin(m * two_pi / 12.0)
        cols["month_cos"] = F.cos(m * two_pi / 12.0)
    cols["is_weekend"] = is_weekend(t).cast("int")
    cols["is_rush_hour"] = is_rush_hour(t).cast("int")
    return cols


def truncate(unit: str, ts="ts") -> Column:
    """Truncate to hour, day, week (Monday) or month in the session zone."""
    return F.date_trunc(unit, _c(ts))
