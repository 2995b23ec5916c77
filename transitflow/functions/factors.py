"""Multipliers that weather, time of day and events apply to demand and traffic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitflow.functions.calendar import RUSH_HOURS


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _true(cond: Column) -> Column:
    """A comparison on a null measure counts as false."""
    return F.coalesce(cond, F.lit(False))


def weather_impact_factor(precipitation, temperature, wind_speed) -> Column:
    p, t, w = _c(precipitation), _c(temperature), _c(wind_speed)
    return (
        F.when(_true(p > 10), 0.8)
        .when(_true(p > 5), 0.6)
        .when(_true((t < 0) | (t > 35)), 0.7)
        .when(_true(w > 20), 0.5)
        .otherwise(1.0)
    )


def demand_hour_factor(hour) -> Column:
    h = _c(hour)
    return (
        F.when(h.between(7, 9), 2.0)
        .when(h.between(17, 19), 2.5)
        .when(h.between(10, 16), 1.0)
        .otherwise(0.3)
    )


def demand_weather_factor(precipitation, temperature) -> Column:
    p, t = _c(precipitation), _c(temperature)
    rain = F.when(_true(p > 2), 1.3).otherwise(1.0)
    temp = F.when(_true((t < 5) | (t > 40)), 1.2).otherwise(1.0)
    return rain * temp


def traffic_columns(hour, precipitation) -> dict[str, Column]:
    """Traffic level, slowdown, expected speed and fuel rate for an hour and rain."""
    h, p = _c(hour), _c(precipitation)
    rush = h.isin(*RUSH_HOURS)
    wet = _true(p > 5)
    level = (
        F.when(rush, 80).when(h.between(10, 16), 50).otherwise(30)
        + F.when(wet, 20).otherwise(0)
    )
    slowdown = F.when(rush, 1.5).when((h >= 22) | (h <= 5), 0.7).otherwise(1.0) * F.when(
        wet, 1.3
    ).otherwise(1.0)
    return {
        "congestion_level": F.least(level, F.lit(100)).cast("int"),
        "slowdown": slowdown,
        "expected_speed": 30.0 / slowdown,
        "fuel_rate": 0.1 * (1.0 + (1.0 / slowdown - 1.0) / 2.0),
    }
