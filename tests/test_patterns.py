"""Booking, posting and collection patterns on small made-up schedules."""

from __future__ import annotations

from pyspark.sql import functions as F

from slotwatch.functions import joins
from slotwatch.operators import lifecycle as L
from slotwatch.operators import patterns as Pt
from slotwatch.operators import prepare as P
from slotwatch.operators.spine import time_spine
from tests.builders import DAY, schedule, ts, worked_raw
from tests.frames import spark_rows


def test_intervals_expand_to_the_schedule(spark):
    sched = P.prepare_schedule(worked_raw(spark))
    got = Pt.availability_intervals(sched)
    runs = L.series_grabs(sched)
    again = got.join(runs, ["id", "test"]).where("grab between from_grab and to_grab").select("id", "test", "appointment", "grab")
    assert spark_rows(again) == spark_rows(sched.select(again.columns))
    ten_thirty = got.where(f"appointment = timestamp_ntz'{DAY} 10:30:00'").select("from_grab", "runs", "gone_grab")
    assert spark_rows(ten_thirty) == {(ts(f"{DAY} 08:00"), 1, ts(f"{DAY} 09:00")): 1, (ts(f"{DAY} 10:00"), 1, ts(f"{DAY} 11:00")): 1}


def test_median_counts_slots_that_stay_free(spark):
    runs = [f"{DAY} {h:02}:00" for h in range(6)]
    rows = [(1, "Blood Test", f"{DAY} 20:00", g) for g in runs]  # free from the start: left out
    rows += [(1, "Blood Test", f"{DAY} 21:00", g) for g in runs[1:]]  # never booked
    rows += [(1, "Blood Test", f"{DAY} 22:00", g) for g in runs[1:2]]  # booked after an hour
    rows += [(1, "Blood Test", f"{DAY} 23:00", g) for g in runs[1:4]]  # booked after three hours
    slots = L.first_bookings(schedule(spark, rows))
    centers = spark.createDataFrame([], "center_id bigint, latitude double, longitude double, grab_time string")
    (row,) = Pt.booking_speed(slots, centers).collect()
    assert (row["slots"], row["booked"], row["median_hours"], row["distance_km"], row["rank"]) == (3, 2, 3.0, None, 1)


def test_grid_labels_where_the_session_zone_skips_midnight(spark):
    sched = schedule(spark, [(1, "Blood Test", "2019-03-31 10:00", "2019-03-30 10:00")])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Beirut")
        labels = {r["label"] for f in ("D", "H") for r in time_spine(sched, f).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert "Sun 31 Mar" in labels and labels <= {"Sun 31 Mar", "06:00", "09:00", "12:00"}


def test_empty_schedule_gives_empty_patterns(spark):
    none = schedule(spark, [])
    assert Pt.availability_intervals(none).count() == 0
    assert Pt.series_availability_daily(none).count() == 0
    assert Pt.weekly_booking_pattern(none, L.activity_from_schedule(none, past_only=False)).count() == 168


def test_audit_tells_which_side_lists_a_slot(spark):
    pages = spark.createDataFrame([(ts(f"{DAY} 08:00"),)], "grab timestamp_ntz")
    row = lambda hour, grab="08:00": (1, "Blood Test", f"{DAY} {hour}:00", f"{DAY} {grab}")
    rebuilt, table = schedule(spark, [row(10), row(11)]), schedule(spark, [row(11), row(12), row(13), row(13, "09:00")])
    assert spark_rows(Pt.page_snapshot_audit(pages, rebuilt, table)) == {(ts(f"{DAY} 08:00"), 1, "Blood Test", 1, 1, 2): 1}


def test_sightings_by_slot_are_whole_and_need_no_further_shuffle(spark):
    # 200 runs, more than a word of bits holds; repeated rows, and a slot seen now and then.
    rows = spark.range(800).selectExpr(
        "id % 2 AS id", "concat('A', id % 2) AS test", "TIMESTAMP_NTZ'2019-04-01 09:00:00' + make_dt_interval(id % 2) AS appointment",
        "TIMESTAMP_NTZ'2019-03-20 00:00:00' + make_dt_interval(0, id % 200) AS grab",
    ).filter("id = 0 OR hour(grab) % 5 = 0")
    seen = L.sightings_by_slot(rows)
    assert sorted(map(tuple, seen.collect())) == sorted(map(tuple, rows.distinct().collect()))
    in_order = seen.selectExpr("*", "lead(grab) OVER (PARTITION BY id, test, appointment ORDER BY grab) AS next")
    above, below = in_order._jdf.queryExecution().executedPlan().toString().split("BroadcastHashJoin", 1)
    assert "Exchange" not in above and "Exchange" in below


def test_neighbouring_runs_fit_a_broadcast_with_64_runs_a_row(spark, monkeypatch):
    # 200 runs; series 1 lists at some of them only, with gaps of more than 64 runs and at both ends of a word.
    listed = [0, 1, 62, 63, 64, 65, 127, 128, 199]
    rows = spark.range(200).selectExpr("explode(array(0L, 1L)) AS id", "'A' AS test", "id AS n").filter(F.col("id").eqNullSafe(0) | F.col("n").isin(listed))
    rows = rows.selectExpr("id", "test", "TIMESTAMP_NTZ'2019-04-01 09:00:00' AS appointment", "TIMESTAMP_NTZ'2019-03-20 00:00:00' + make_dt_interval(0, n) AS grab")
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 50)
    got = L.with_neighbours(rows, L.stored_series_grabs(rows))
    assert spark_rows(got.drop("appointment")) == spark_rows(L.grab_neighbours(rows).select(got.drop("appointment").columns))
    assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
