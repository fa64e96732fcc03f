"""Waiting times, distance from a city point, and approximate summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwatch.functions import time as T
from slotwatch.keys import BOOKED, SERIES, SLOT

EARTH_RADIUS_KM = 6371.0


def next_free_wait(schedule: DataFrame) -> DataFrame:
    """Per series and grab: the earliest listed appointment at or after the
    grab, and the wait to it in seconds. Grouping by (series, grab) bounds a
    group by one run's listing, and the partial aggregate runs before the
    shuffle."""
    nxt = F.min(F.when(F.col("appointment") >= F.col("grab"), F.col("appointment")))
    return (
        schedule.groupBy(*SERIES, "grab")
        .agg(nxt.alias("next_appointment"))
        .filter(F.col("next_appointment").isNotNull())
        .withColumn("wait_seconds", T.seconds_between("grab", "next_appointment"))
    )


def center_wait_ranking(waits: DataFrame) -> DataFrame:
    """Centers by mean wait in hours over all their tests, longest first."""
    means = waits.groupBy("id").agg(F.avg(F.col("wait_seconds") / 3600.0).alias("mean_wait_hours"))
    w = Window.orderBy(F.col("mean_wait_hours").desc(), F.col("id").asc())
    return means.withColumn("rank", F.row_number().over(w))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def latest_coordinates(centers: DataFrame) -> DataFrame:
    """Per center, latitude and longitude of its latest listing row that has
    both (ties broken by the larger coordinates)."""
    located = centers.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    latest = located.groupBy(F.col("center_id").alias("id")).agg(
        F.max_by(
            F.struct("latitude", "longitude"), F.struct("grab_time", "latitude", "longitude")
        ).alias("_c")
    )
    return latest.select("id", "_c.latitude", "_c.longitude")


def distance_booking_correlation(
    final: DataFrame, centers: DataFrame, lat: float = 52.4081, lon: float = -1.5106
) -> DataFrame:
    """Pearson correlation across centers between distance from a point and
    the booked share of their past slots; null for fewer than two centers or
    no variance."""
    shares = final.groupBy("id").agg(
        (F.count_if(F.col("final_status") == BOOKED) / F.count(F.lit(1))).alias("booked_share")
    )
    pts = shares.join(latest_coordinates(centers), "id").withColumn(
        "distance_km", haversine_km(F.lit(lat), F.lit(lon), F.col("latitude"), F.col("longitude"))
    )
    stats = pts.agg(
        F.count(F.lit(1)).alias("centers"),
        F.corr("distance_km", "booked_share").alias("_r"),
        F.stddev_pop("distance_km").alias("_sd"),
        F.stddev_pop("booked_share").alias("_sb"),
    )
    ok = (F.col("centers") >= 2) & (F.col("_sd") > 0) & (F.col("_sb") > 0)
    return stats.select("centers", F.when(ok, F.col("_r")).alias("correlation"))


def approx_open_window_quantiles(windows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of open windows per series,
    from mergeable sketches (partial aggregation before the shuffle)."""
    q = F.percentile_approx("open_window", [0.5, 0.9], accuracy)
    return windows.groupBy(*SERIES).agg(q.alias("_q")).select(
        *SERIES, F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def booking_lead_time(activity_df: DataFrame) -> DataFrame:
    """Per series: bookings, and the mean, shortest and longest time in hours
    between a booking (the grab that first missed the slot) and the
    appointment it took."""
    books = activity_df.filter(F.col("action") == "book").withColumn(
        "_lead", T.seconds_between("grab", "appointment") / 3600.0
    )
    return books.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.avg("_lead").alias("mean_lead_hours"),
        F.min("_lead").alias("min_lead_hours"),
        F.max("_lead").alias("max_lead_hours"),
    )


def cancellation_rebooking(activity_df: DataFrame) -> DataFrame:
    """Per series: cancellations, how many of them were booked again before
    the slot's time (the slot's next action is a booking), and the mean hours
    from cancellation to that booking. The window is per slot, whose actions
    are bounded by the runs."""
    w = Window.partitionBy(*SLOT).orderBy("grab")
    nxt = activity_df.select(
        *SERIES,
        "action",
        "grab",
        F.lead("action").over(w).alias("_next_action"),
        F.lead("grab").over(w).alias("_next_grab"),
    ).filter(F.col("action") == "cancel")
    rebooked = F.col("_next_action") == "book"
    return nxt.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("cancellations"),
        F.count_if(rebooked).alias("rebooked"),
        F.avg(F.when(rebooked, T.seconds_between("grab", "_next_grab") / 3600.0)).alias("mean_rebook_hours"),
    )
