"""Banding rules: score thresholds mapped to labels or levels.

Every rule keeps a null input null unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def severity_band(score) -> Column:
    """Congestion or severity score 0..100: < 30 low, < 60 medium, < 80 high,
    else critical; null stays null."""
    s = _c(score)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s < 30, "low")
        .when(s < 60, "medium")
        .when(s < 80, "high")
        .otherwise("critical")
    )


def speed_congestion_score(avg_speed) -> Column:
    """Mean speed (km/h) to a congestion score; a null speed scores 25."""
    s = _c(avg_speed)
    return (
        F.when(s < 10, 100).when(s < 20, 75).when(s < 30, 50).otherwise(25).cast("int")
    )


def station_congestion_level(net_flow) -> Column:
    """Net inflow of a stop-hour to a congestion level."""
    n = _c(net_flow)
    return F.when(n > 100, 90).when(n > 50, 70).when(n > 20, 50).otherwise(30).cast("int")


def occupancy_band(occupancy) -> Column:
    o = _c(occupancy)
    return (
        F.when(o.isNull(), F.lit(None).cast("string"))
        .when(o < 50, "green")
        .when(o < 80, "orange")
        .otherwise("red")
    )


def route_congestion_band(score) -> Column:
    s = _c(score)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s < 40, "green")
        .when(s < 70, "yellow")
        .otherwise("red")
    )


def overall_status_band(score) -> Column:
    s = _c(score)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s > 70, "red")
        .when(s > 40, "orange")
        .otherwise("green")
    )
