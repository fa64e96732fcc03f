"""When patients book, how quickly slots go, and how regularly days are opened.

All inputs are prepared schedules (see ``prepare_schedule``) unless a function
says otherwise. Windows run over slots, whose rows are bounded by the runs, or
over tables that were aggregated to a few rows per series, run or center.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwatch.functions import time as T
from slotwatch.keys import BOOK, CANCEL, DEFAULT_TZ, SERIES, SLOT
from slotwatch.operators.lifecycle import stored_series_grabs, with_neighbours
from slotwatch.operators.waits import haversine_km, latest_coordinates

# Features compared with how quickly a center's slots get booked.
SPEED_FEATURES = ("distance_km", "tests", "slots", "mean_open_window")


def availability_intervals(
    schedule: DataFrame, series_grab_bound: int | None = None, grabs: DataFrame | None = None
) -> DataFrame:
    """The schedule without loss as stretches of consecutive runs of a series
    that all list a slot; ``gone_grab`` is the first run after the stretch.
    ``grabs`` is as in ``first_bookings``."""
    grabs = stored_series_grabs(schedule) if grabs is None else grabs
    seen = with_neighbours(schedule.select(*SLOT, "grab"), grabs, series_grab_bound)
    by_slot = Window.partitionBy(*SLOT).orderBy("grab")
    # A stretch opens where the slot was not listed at the run before.
    opens = (~F.lag("grab").over(by_slot).eqNullSafe(F.col("prev_grab"))).cast("int")
    return (
        seen.withColumn("_opens", opens)
        .withColumn("_stretch", F.sum("_opens").over(by_slot))
        .groupBy(*SLOT, "_stretch")
        .agg(
            F.min("grab").alias("from_grab"),
            F.max("grab").alias("to_grab"),
            F.count(F.lit(1)).alias("runs"),
            F.max_by("next_grab", "grab").alias("gone_grab"),
        )
        .drop("_stretch")
    )


def booking_lead_quantiles(activity: DataFrame) -> DataFrame:
    """Per series, exact median and 90th percentile of the hours between a
    booking and its appointment. Distinct leads are whole minutes, so the
    counts behind a quantile are bounded by the posting horizon."""
    lead = T.seconds_between("grab", "appointment")
    return activity.filter(F.col("action") == BOOK).groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("bookings"),
        (F.percentile(lead, 0.5) / 3600.0).alias("median_hours"),
        (F.percentile(lead, 0.9) / 3600.0).alias("p90_hours"),
    )


def series_availability_daily(schedule: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per series and local day of collection: the share of the day's runs at
    which the series listed anything, and of those the share that listed an
    appointment on the same day. Days without a listing of the series count."""
    day = T.local_date("grab", tz)
    listings = schedule.groupBy(*SERIES, "grab").agg(
        F.max(T.local_date("appointment", tz) == day).alias("_same_day")
    )
    listed = listings.groupBy(*SERIES, day.alias("day")).agg(
        F.count(F.lit(1)).alias("listed_runs"), F.count_if("_same_day").alias("same_day_runs")
    )
    per_day = listings.select("grab").distinct().groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("runs"))
    # One array entry per calendar day, given to each series.
    calendar = per_day.agg(F.collect_list(F.struct("day", "runs"))).scalar()
    grid = listed.select(*SERIES).distinct().select(*SERIES, F.inline(calendar))
    full = grid.join(listed, [*SERIES, "day"], "left").fillna(0, ["listed_runs", "same_day_runs"])
    return full.select(
        *SERIES,
        "day",
        "runs",
        "listed_runs",
        (F.col("listed_runs") / F.col("runs")).alias("availability"),
        "same_day_runs",
        F.try_divide("same_day_runs", "listed_runs").alias("same_day_share"),
    )


def weekly_booking_pattern(schedule: DataFrame, activity: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Bookings, cancellations and runs for each of the 168 local hours of a
    week (weekday 1 is Monday)."""
    wall = T.to_wall("grab", tz)
    hour_of_week = (F.weekday(wall) * 24 + F.hour(wall)).cast("long").alias("_h")
    changes = activity.groupBy("grab").agg(
        F.count_if(F.col("action") == BOOK).alias("bookings"), F.count_if(F.col("action") == CANCEL).alias("cancellations")
    )
    runs = schedule.select("grab").distinct().join(changes, "grab", "left")
    hours = runs.groupBy(hour_of_week).agg(
        F.sum("bookings").alias("bookings"), F.sum("cancellations").alias("cancellations"), F.count(F.lit(1)).alias("runs")
    )
    week = schedule.sparkSession.range(7 * 24).withColumnRenamed("id", "_h")
    return week.join(hours, "_h", "left").fillna(0).select(
        (F.floor(F.col("_h") / 24) + 1).cast("int").alias("weekday"),
        (F.col("_h") % 24).cast("int").alias("hour"),
        "bookings",
        "cancellations",
        "runs",
    )


def collection_health(raw: DataFrame, centers: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per run of the raw snapshots or center listings: minutes since the run
    before, what it listed, and how many series it missed that earlier and
    later runs list. Rows without a readable run time are ignored."""
    time = T.parse_time_text("grab_time", with_seconds=False).alias("grab")
    raw_rows = raw.groupBy(time).agg(F.count(F.lit(1)).alias("raw_rows"))
    listed_centers = centers.groupBy(time).agg(F.countDistinct("center_id").alias("centers"))

    series = Window.partitionBy(*SERIES)
    listings = schedule.groupBy(*SERIES, "grab").agg(F.count(F.lit(1)).alias("_slots"))
    listings = listings.withColumns({"_first": F.min("grab").over(series), "_last": F.max("grab").over(series)})
    starts, ends = F.col("grab") == F.col("_first"), F.col("grab") == F.col("_last")
    listed = listings.groupBy("grab").agg(
        F.sum("_slots").alias("slots"),
        F.count(F.lit(1)).alias("series"),
        F.count_if(starts & ~ends).alias("_starts"),
        F.count_if(ends & ~starts).alias("_ends"),
        F.count_if(~starts & ~ends).alias("_inside"),
    )
    runs = raw_rows.join(listed_centers, "grab", "full").join(listed, "grab", "left").filter("grab is not null").fillna(0)
    # One row per run, in time order.
    before = Window.orderBy("grab").rowsBetween(Window.unboundedPreceding, -1)
    up_to = Window.orderBy("grab").rowsBetween(Window.unboundedPreceding, 0)
    expected = F.coalesce(F.sum("_starts").over(before), F.lit(0)) - F.sum("_ends").over(up_to)
    return runs.select(
        "grab",
        T.minutes_between(F.lag("grab").over(Window.orderBy("grab")), "grab").alias("gap_minutes"),
        "raw_rows",
        "slots",
        "series",
        (expected - F.col("_inside")).alias("absent_series"),
        "centers",
    )


def posting_rules(windows: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per series, how many days ahead and at what local hour it usually opens
    a new appointment date, from the slots' open windows. Dates already open
    at the series' first run are left out."""
    batches = windows.groupBy(*SERIES, "appointment_date", "first_appearance").agg(F.count(F.lit(1)).alias("_n"))
    dates = batches.groupBy(*SERIES, "appointment_date").agg(
        F.min("first_appearance").alias("_opening"),
        F.min_by("_n", "first_appearance").alias("_at_once"),
        F.sum("_n").alias("_slots"),
    )
    opened = dates.withColumn("_start", F.min("_opening").over(Window.partitionBy(*SERIES))).filter("_opening != _start")
    wall = T.to_wall("_opening", tz)
    pairs = opened.groupBy(
        *SERIES, F.datediff("appointment_date", F.to_date(wall)).alias("days_ahead"), F.hour(wall).alias("hour")
    ).agg(F.count(F.lit(1)).alias("_dates"), F.sum("_at_once").alias("_at_once"), F.sum("_slots").alias("_slots"))
    common = F.max_by(F.struct("days_ahead", "hour", "_dates"), F.struct("_dates", -F.col("days_ahead"), -F.col("hour")))
    rules = pairs.groupBy(*SERIES).agg(
        F.sum("_dates").alias("dates"), common.alias("_rule"), (F.sum("_at_once") / F.sum("_slots")).alias("at_once_share")
    )
    return rules.select(
        *SERIES, "dates", "_rule.days_ahead", "_rule.hour", (F.col("_rule._dates") / F.col("dates")).alias("rule_share"), "at_once_share"
    )


def booking_speed(
    slots: DataFrame, centers: DataFrame, tz: str = DEFAULT_TZ, lat: float = 52.4081, lon: float = -1.5106
) -> DataFrame:
    """Per center, the median hours from posting to first booking, and features
    that might explain it; quickest first.

    ``slots`` comes from ``first_bookings``. Slots never booked count as free
    up to their last run (Kaplan-Meier), so the median is null where fewer than
    half get booked. Slots listed at their series' first run are left out, as
    they were posted at an unknown time.
    """
    posted = slots.filter("not at_start").select(
        "id",
        "test",
        F.col("booked").isNotNull().alias("_booked"),
        T.seconds_between("posted", F.coalesce("booked", "last_seen")).alias("_seconds"),
        F.datediff(T.local_date("appointment", tz), T.local_date("posted", tz)).alias("_window"),
    )
    features = posted.groupBy("id").agg(
        F.count(F.lit(1)).alias("slots"),
        F.count_if("_booked").alias("booked"),
        F.countDistinct("test").alias("tests"),
        F.avg("_window").alias("mean_open_window"),
    )
    # Distinct durations of a center are whole minutes, bounded by the horizon.
    steps = posted.groupBy("id", "_seconds").agg(F.count(F.lit(1)).alias("_n"), F.count_if("_booked").alias("_gone"))
    steps = steps.withColumn("_left", F.sum("_n").over(Window.partitionBy("id").orderBy(F.desc("_seconds"))))
    stay = F.sum(F.when(F.col("_gone") < F.col("_left"), F.log1p(-F.col("_gone") / F.col("_left"))))
    free = F.when(F.col("_gone") == F.col("_left"), 0.0).otherwise(F.exp(stay.over(Window.partitionBy("id").orderBy("_seconds"))))
    medians = (
        steps.withColumn("_free", free).filter("_gone > 0 and _free <= 0.5 + 1e-9")
        .groupBy("id").agg((F.min("_seconds") / 3600.0).alias("median_hours"))
    )
    distance = haversine_km(F.lit(lat), F.lit(lon), F.col("latitude"), F.col("longitude"))
    located = latest_coordinates(centers).select("id", distance.alias("distance_km"))
    order = Window.orderBy(F.asc_nulls_last("median_hours"), "id")  # one row per center
    return features.join(medians, "id", "left").join(located, "id", "left").select(
        "id", "slots", "booked", "median_hours", "tests", "mean_open_window", "distance_km", F.row_number().over(order).alias("rank")
    )


def _mean_rank(value: str) -> Column:
    """Rank within the feature; equal values share the mean of their ranks."""
    ties = F.count(F.lit(1)).over(Window.partitionBy("feature", value))
    return F.rank().over(Window.partitionBy("feature").orderBy(value)) + (ties - 1) / 2


def booking_speed_predictors(speed: DataFrame) -> DataFrame:
    """Rank correlation of each feature of ``booking_speed`` with the median
    hours to a booking; positive means larger values go with slower booking.
    Centers without a median rank as slowest."""
    pairs = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in SPEED_FEATURES))
    hours = F.coalesce("median_hours", F.lit(float("inf"))).alias("hours")
    values = speed.select(hours, F.inline(pairs)).filter("value is not null")
    ranks = values.select("feature", _mean_rank("value").alias("x"), _mean_rank("hours").alias("y"))
    stats = ranks.groupBy("feature").agg(
        F.count(F.lit(1)).alias("centers"),
        F.when((F.min("x") < F.max("x")) & (F.min("y") < F.max("y")), F.corr("x", "y")).alias("correlation"),
    )
    names = speed.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, SPEED_FEATURES))).alias("feature"))
    return names.join(stats, "feature", "left").fillna(0, ["centers"])


def page_snapshot_audit(pages: DataFrame, from_pages: DataFrame, schedule: DataFrame) -> DataFrame:
    """Appointments per run and series that the schedule rebuilt from stored
    pages and the snapshot schedule both list, or only one of them. Runs
    without stored pages are not compared."""
    minute = T.minute_text("grab").cast("timestamp_ntz")
    runs = pages.select(minute.alias("grab")).distinct()
    side = lambda df, in_pages: df.select("grab", *SLOT, F.lit(in_pages).alias("_pages"))
    listed = side(from_pages, True).unionByName(side(schedule, False)).join(runs, "grab", "left_semi")
    slots = listed.groupBy("grab", *SLOT).agg(F.bool_or("_pages").alias("_p"), F.bool_or(~F.col("_pages")).alias("_t"))
    return slots.groupBy("grab", *SERIES).agg(
        F.count_if(F.col("_p") & F.col("_t")).alias("in_both"),
        F.count_if(~F.col("_t")).alias("only_pages"),
        F.count_if(~F.col("_p")).alias("only_table"),
    )
