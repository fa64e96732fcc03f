"""What patients can expect: sooner appointments elsewhere, earlier ones that
come free, and the wait a day from now.

A wait row is one of ``next_free_wait``: per series and run the next free
appointment. Their number is series x runs, small against the snapshots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwatch.functions import time as T
from slotwatch.keys import SERIES
from slotwatch.operators.nearest import nearest_other
from slotwatch.operators.waits import latest_coordinates, next_free_wait

DAY = 86_400
#: Hours per step of the listed wait, for which a forecast learns its error.
STEP_HOURS = 12


def nearest_alternative_wait(waits: DataFrame, centers: DataFrame) -> DataFrame:
    """Per series whose center has coordinates: the nearest other center with
    the same test, the runs that list a free appointment at both, how many of
    these had the sooner one at the other center, and the mean hours gained then."""
    series = waits.select(*SERIES).distinct().join(latest_coordinates(centers), "id")
    pairs = nearest_other(series, "test")
    other = waits.select(F.col("id").alias("other_id"), "test", "grab", F.col("next_appointment").alias("other_next"))
    both = waits.select(*SERIES, "grab", "next_appointment").join(pairs.select(*SERIES, "other_id"), SERIES).join(other, ["other_id", "test", "grab"])
    gain = T.seconds_between("other_next", "next_appointment") / 3600
    compared = both.groupBy(*SERIES).agg(
        F.count("*").alias("runs"), F.count_if(gain > 0).alias("sooner_runs"), F.avg(F.when(gain > 0, gain)).alias("mean_gain_hours")
    )
    none = F.lit(0).cast("long")
    return pairs.join(compared, SERIES, "left").select(
        *SERIES, "other_id", "distance_km", F.coalesce("runs", none).alias("runs"), F.coalesce("sooner_runs", none).alias("sooner_runs"), "mean_gain_hours"
    )


def with_row_before(waits: DataFrame, *extra: str) -> DataFrame:
    """Wait rows with the run and next appointment of their series' row before,
    and with that row's ``extra`` columns as ``previous_<name>``."""
    before = Window.partitionBy(*SERIES).orderBy("grab")
    lags = {"previous_grab": "grab", "previous_appointment": "next_appointment", **{f"previous_{c}": c for c in extra}}
    return waits.withColumns({name: F.lag(c).over(before) for name, c in lags.items()})


def earlier_slots(rows: DataFrame) -> DataFrame:
    """Of ``with_row_before`` rows, those that offer an earlier appointment than
    the row before, and the hours gained."""
    return rows.where("next_appointment < previous_appointment").select(
        *SERIES, "grab", F.col("next_appointment").alias("appointment"), "previous_grab", "previous_appointment",
        (T.seconds_between("next_appointment", "previous_appointment") / 3600).alias("gained_hours"),
    )


def _seconds(time: str) -> Column:
    return T.seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), time)


def wait_forecast(sightings: DataFrame, days: int = 7) -> DataFrame:
    """Forecast each series' wait a day ahead, for the runs of the last ``days``.

    What a series listed a day before is the base: the first of those slots that
    is still to come at the forecast run. How far the true wait usually is from
    it (slots get booked or come free) is learned as a median per step of the
    base, from runs over a day before the first forecast. Where nothing listed is
    left, the usual wait of such runs is forecast, or the last known one.
    ``sightings`` may hold repeated rows.
    """
    # One run's listing of one series bounds each array.
    ahead = F.array_sort(F.collect_set(F.when(T.seconds_between("grab", "appointment") >= DAY, F.col("appointment"))))
    listed = sightings.groupBy(*SERIES, "grab").agg(ahead.alias("ahead"))
    waits = next_free_wait(sightings).withColumn("at", _seconds("grab"))
    day_before = Window.partitionBy(*SERIES).orderBy("at").rangeBetween(Window.unboundedPreceding, -DAY)
    known = waits.select(
        *SERIES, "grab", (F.col("wait_seconds") / 3600).alias("actual_hours"),
        F.last(F.struct("grab", "wait_seconds")).over(day_before).alias("last"),
    ).where("last is not null")
    base = F.array_min(F.filter("ahead", lambda a: a >= F.col("grab")))
    rows = (
        known.join(listed.select(*SERIES, F.col("grab").alias("seen"), "ahead"), (F.col("last.grab") == F.col("seen")) & (known.id == listed.id) & (known.test == listed.test))
        .select(known.id, known.test, "grab", "actual_hours", (F.col("last.wait_seconds") / 3600).alias("last_hours"), base.alias("base"))
        .withColumn("base_hours", T.seconds_between("grab", "base") / 3600)
        .withColumn("step", F.coalesce(F.floor(F.col("base_hours") / STEP_HOURS), F.lit(-1)))
    )
    end = waits.agg(F.max("grab").alias("end"))
    rows = rows.drop("base").join(F.broadcast(end), how="cross").withColumn("age", T.seconds_between("grab", "end"))
    off = F.col("actual_hours") - F.coalesce("base_hours", F.lit(0.0))
    # Steps are bounded by how far ahead centers post.
    learned = rows.where(F.col("age") >= (days + 1) * DAY).groupBy("step").agg(F.percentile_approx(off, 0.5).alias("off"))
    forecast = F.coalesce(F.col("base_hours") + F.coalesce("off", F.lit(0.0)), "off", "last_hours")
    return rows.where(F.col("age") < days * DAY).join(learned, "step", "left").select(
        *SERIES, "grab", "actual_hours", "last_hours", F.greatest(forecast, F.lit(0.0)).alias("predicted_hours")
    )
