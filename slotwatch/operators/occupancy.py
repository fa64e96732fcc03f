"""Occupancy: the booked share of past slots, per series, day and hour.

Input is a final-status table (one row per slot with ``final_status``).
Rates are ``floor(100 * booked / total)``; a status that never occurs counts 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwatch.functions import time as T
from slotwatch.keys import AVAILABLE, BOOKED, DEFAULT_TZ, SERIES, SLOT


def _rates(final: DataFrame, keys: list[str | Column]) -> DataFrame:
    counts = final.groupBy(*keys).agg(
        F.count_if(F.col("final_status") == BOOKED).alias("booked"),
        F.count_if(F.col("final_status") == AVAILABLE).alias("available"),
    )
    return counts.withColumn("occupancy_rate", _rate("booked", "available"))


def _rate(booked: str, available: str) -> Column:
    # Exact for any count below 2**53: a non-integer ratio is at least 1/total
    # away from the next integer.
    total = F.col(booked) + F.col(available)
    return F.floor(F.lit(100) * F.col(booked) / total).cast("bigint")


def appointment_day(tz: str = DEFAULT_TZ) -> Column:
    return T.local_date("appointment", tz)


def appointment_hour(tz: str = DEFAULT_TZ) -> Column:
    return T.floor_hours(T.to_wall("appointment", tz), 1)


def occupancy_overall(final: DataFrame) -> DataFrame:
    """Booked and available slots and the booked rate per series."""
    return _rates(final, SERIES).select(*SERIES, "booked", "available", "occupancy_rate")


def occupancy_daily(final: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """The same per series and local appointment day."""
    return _rates(final.withColumn("appointment_day", appointment_day(tz)), SERIES + ["appointment_day"])


def occupancy_hourly(final: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """The same per series and local appointment hour (a wall time)."""
    return _rates(final.withColumn("appointment_hour", appointment_hour(tz)), SERIES + ["appointment_hour"])


def occupancy(final: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every slot with its local day and hour and the booked rates of its
    series, of its series and day, and of its series and hour.

    The three rate tables are pre-aggregated (series x days or hours rows, far
    fewer than slots) and joined back on their keys; Spark broadcasts them
    when they are small and otherwise joins by shuffle, splitting skewed keys
    at run time.
    """
    slots = final.withColumn("appointment_day", appointment_day(tz)).withColumn(
        "appointment_hour", appointment_hour(tz)
    )
    overall = _rates(slots, SERIES).select(*SERIES, "occupancy_rate")
    daily = _rates(slots, SERIES + ["appointment_day"]).select(
        *SERIES, "appointment_day", F.col("occupancy_rate").alias("daily_rate")
    )
    hourly = _rates(slots, SERIES + ["appointment_hour"]).select(
        *SERIES, "appointment_hour", F.col("occupancy_rate").alias("hourly_rate")
    )
    return (
        slots.join(overall, SERIES)
        .join(daily, SERIES + ["appointment_day"])
        .join(hourly, SERIES + ["appointment_hour"])
        .select(
            *SLOT,
            "final_status",
            "appointment_day",
            "appointment_hour",
            "occupancy_rate",
            "daily_rate",
            "hourly_rate",
        )
    )
