"""Posting analysis: when slots first appear and how far ahead they are posted.

A *wave* is a first-appearance time shared by many slots, when a center opens
a batch of dates at once. The most common first-appearance time is the start
of collection (everything already posted shows up then), so the waves of
interest are the next most common ones.

Ranked tables here (first-appearance times, waves) have at most one row per
run, so ordering them globally is cheap; the wave table has at most ``n`` rows
and is broadcast without further checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwatch.functions import time as T
from slotwatch.keys import DEFAULT_TZ, SERIES, SLOT


def first_appearance(schedule: DataFrame) -> DataFrame:
    """Earliest grab per slot, future slots and late sightings included."""
    return schedule.groupBy(*SLOT).agg(F.min("grab").alias("first_appearance"))


def first_posting(schedule: DataFrame, day_tz: str = "UTC") -> DataFrame:
    """Earliest grab per series and appointment date, the date taken in
    ``day_tz`` (UTC by default, so a 00:30 summer slot belongs to the day
    before)."""
    day = F.to_date("appointment") if day_tz == "UTC" else T.local_date("appointment", day_tz)
    return schedule.groupBy(*SERIES, day.alias("appointment_date")).agg(
        F.min("grab").alias("first_posting")
    )


def open_window(first: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Calendar days between the local date a slot was first listed and its
    local date (negative when first seen after its day)."""
    return (
        first.withColumn("appointment_date", T.local_date("appointment", tz))
        .withColumn("first_date", T.local_date("first_appearance", tz))
        .withColumn("open_window", F.datediff("appointment_date", "first_date"))
    )


def appearances_per_date(windows: DataFrame) -> DataFrame:
    """How many (series, date) pairs were opened in one, two or more runs."""
    per_date = windows.groupBy(*SERIES, "appointment_date").agg(
        F.countDistinct("first_appearance").alias("n_appearances")
    )
    return per_date.groupBy("n_appearances").agg(F.count(F.lit(1)).alias("pairs"))


def ranked_appearances(first: DataFrame) -> DataFrame:
    """Distinct first-appearance times ranked by slot count, descending, the
    earlier time first on ties (at most one row per run)."""
    counts = first.groupBy("first_appearance").agg(F.count(F.lit(1)).alias("slots"))
    w = Window.orderBy(F.col("slots").desc(), F.col("first_appearance").asc())
    return counts.withColumn("rank", F.row_number().over(w))


def top_appearances(first: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most common first-appearance times and their slot counts."""
    return ranked_appearances(first).filter(F.col("rank") <= k).select("rank", "first_appearance", "slots")


def posting_waves(first: DataFrame, skip: int = 1, n: int = 2) -> DataFrame:
    """Waves 1..n: the first-appearance times ranked ``skip + 1`` to
    ``skip + n`` (the top one is the start of collection)."""
    ranked = ranked_appearances(first)
    return ranked.filter((F.col("rank") > skip) & (F.col("rank") <= skip + n)).select(
        (F.col("rank") - skip).cast("int").alias("wave"), "first_appearance", "slots"
    )


def _in_waves(first: DataFrame, waves: DataFrame) -> DataFrame:
    return first.join(F.broadcast(waves.select("wave", "first_appearance")), "first_appearance")


def wave_centers(first: DataFrame, waves: DataFrame) -> DataFrame:
    """Centers that posted at least one slot in each wave."""
    return _in_waves(first, waves).select("wave", "id").distinct()


def wave_overlap(cohorts: DataFrame) -> DataFrame:
    """Centers in both wave 1 and wave 2; empty when the cohorts are disjoint."""
    one = cohorts.filter(F.col("wave") == 1).select("id")
    two = cohorts.filter(F.col("wave") == 2).select("id")
    return one.intersect(two)


def wave_dates(windows: DataFrame, waves: DataFrame, by: str = "series") -> DataFrame:
    """Distinct local appointment dates opened in each wave, per series or per
    center (``by='center'``), ascending. A set holds at most one entry per
    calendar day."""
    keys = ["wave", *SERIES] if by == "series" else ["wave", "id"]
    return _in_waves(windows, waves).groupBy(*keys).agg(
        F.sort_array(F.collect_set("appointment_date")).alias("dates")
    )


def wave_open_window(windows: DataFrame, waves: DataFrame) -> DataFrame:
    """Posting horizon per series for wave 1, wave 2 and both together.

    A scope's slots are grouped by open window; the horizon is the window of
    the group whose earliest appointment is latest (the larger window on a
    tie). Within one wave this is usually the largest window; across two it
    need not be.
    """
    scoped = _in_waves(windows, waves).withColumn(
        "scope",
        F.explode(F.array(F.col("wave").cast("string"), F.lit("1+2"))),
    )
    groups = scoped.groupBy("scope", *SERIES, "open_window").agg(F.min("appointment").alias("_start"))
    return groups.groupBy("scope", *SERIES).agg(
        F.max_by("open_window", F.struct("_start", "open_window")).alias("horizon")
    )


def remaining_centers(schedule: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Every center of the schedule that posted in neither wave."""
    return schedule.select("id").distinct().join(cohorts.select("id"), "id", "left_anti")


def remaining_profile(first: DataFrame, remaining: DataFrame) -> DataFrame:
    """Tests and distinct first-appearance times (ascending) of the given
    centers."""
    return first.join(remaining, "id", "left_semi").groupBy("id").agg(
        F.sort_array(F.collect_set("test")).alias("tests"),
        F.sort_array(F.collect_set("first_appearance")).alias("first_appearances"),
    )


def series_cohorts(schedule: DataFrame, cohorts: DataFrame, horizons: DataFrame) -> DataFrame:
    """Per series: which waves its center posted in ('1', '2', '1+2' or
    'none') and its horizon over both waves (null when none)."""
    per_center = cohorts.groupBy("id").agg(
        F.max(F.col("wave") == 1).alias("_w1"), F.max(F.col("wave") == 2).alias("_w2")
    )
    cohort = (
        F.when(F.col("_w1") & F.col("_w2"), F.lit("1+2"))
        .when(F.col("_w1"), F.lit("1"))
        .when(F.col("_w2"), F.lit("2"))
        .otherwise(F.lit("none"))
    )
    both = horizons.filter(F.col("scope") == "1+2").select(*SERIES, "horizon")
    return (
        schedule.select(*SERIES).distinct()
        .join(per_center, "id", "left")
        .join(both, SERIES, "left")
        .select(
            *SERIES,
            cohort.alias("cohort"),
            F.when(cohort != "none", F.col("horizon")).cast("int").alias("horizon"),
        )
    )
