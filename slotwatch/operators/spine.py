"""Labelled calendar grids per series, to join results against.

Each series' appointment range is taken as local wall time and padded three
hours each way (in wall time). Grids:

* ``D``: every 12 hours from the padded start's midnight to the padded end's
  midnight; midnight labelled like ``Mon 11 Mar``, noon like ``12:00``.
* ``H``: every 3 hours, both ends floored to a multiple of 3 hours; midnight
  labelled like ``Mon 11 00:00``, other points like ``03:00``.
* ``W``: midnight of the first date, of every Monday after it up to the last
  date, and of the last date, each once; labelled like ``Mon 11 Mar``.

A grid has one row per point, a few per day of the series' span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwatch.functions import time as T
from slotwatch.keys import DEFAULT_TZ, SERIES

# Label formats of the grids (day-month labels, clock labels).
DAY_LABEL = "EEE dd MMM"
HOUR_DAY_LABEL = "EEE dd"

FREQS = ("D", "H", "W")


def _hours(n: int):
    return F.make_dt_interval(F.lit(0), F.lit(n), F.lit(0))


def time_spine(schedule: DataFrame, freq: str = "D", tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per series and grid point: ``point`` (wall time) and ``label``."""
    if freq not in FREQS:
        raise ValueError(f"freq must be one of {FREQS}, not {freq!r}")
    bounds = schedule.groupBy(*SERIES).agg(
        (F.min(T.to_wall("appointment", tz)) - _hours(3)).alias("_lo"),
        (F.max(T.to_wall("appointment", tz)) + _hours(3)).alias("_hi"),
    )
    if freq == "D":
        points = F.sequence(T.midnight("_lo"), T.midnight("_hi"), _hours(12))
    elif freq == "H":
        points = F.sequence(T.floor_hours("_lo", 3), T.floor_hours("_hi", 3), _hours(3))
    else:
        days = F.sequence(F.to_date("_lo"), F.to_date("_hi"))
        mondays = F.filter(days, lambda d: F.dayofweek(d) == 2)
        dates = F.array_distinct(
            F.concat(F.array(F.to_date("_lo")), mondays, F.array(F.to_date("_hi")))
        )
        points = F.transform(dates, lambda d: d.cast("timestamp_ntz"))
    grid = bounds.select(*SERIES, F.explode(points).alias("point"))
    at_midnight = (F.hour("point") == 0) & (F.minute("point") == 0)
    # Dates and clock times are formatted apart: the session time zone may skip a point.
    day, clock = F.to_date("point"), F.substring(T.minute_text("point"), 12, 5)
    if freq == "D":
        label = F.when(at_midnight, F.date_format(day, DAY_LABEL)).otherwise(clock)
    elif freq == "H":
        label = F.when(at_midnight, F.concat_ws(" ", F.date_format(day, HOUR_DAY_LABEL), clock)).otherwise(clock)
    else:
        label = F.date_format(day, DAY_LABEL)
    return grid.withColumn("label", label)
