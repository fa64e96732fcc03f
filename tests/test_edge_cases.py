"""Edge cases of the schedule semantics."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from slotwatch.operators import lifecycle as L
from slotwatch.operators import occupancy as O
from slotwatch.operators import posting as Po
from slotwatch.operators import prepare as P
from slotwatch.operators import profile as Pr
from slotwatch.operators import spine as Sp
from tests.builders import raw, schedule, ts, worked_raw


def test_series_missing_from_a_grab_has_no_rows_there(spark):
    # Series A is absent at 09:00 (its page failed); series B is present.
    s = schedule(spark, [
        (1, "A", "2019-01-15 10:00", "2019-01-15 08:00"),
        (1, "A", "2019-01-15 10:00", "2019-01-15 10:00"),
        (2, "B", "2019-01-15 10:00", "2019-01-15 09:00"),
    ])
    grabs_a = {r.grab for r in L.history(s).filter("test = 'A'").collect()}
    assert grabs_a == {ts("2019-01-15 08:00"), ts("2019-01-15 10:00")}
    assert L.activity_from_schedule(s).filter("test = 'A'").count() == 0


def test_shuffled_and_repeated_rows_change_nothing(spark):
    base = worked_raw(spark)
    noisy = base.unionByName(base).unionByName(base.limit(5)).orderBy(F.rand(3))
    a = L.activity_from_schedule(P.prepare_schedule(base)).collect()
    b = L.activity_from_schedule(P.prepare_schedule(noisy)).collect()
    assert sorted(a) == sorted(b)


def test_rates_floor_and_missing_status(spark):
    f = spark.createDataFrame(
        [(1, "A", "booked"), (1, "A", "booked"), (1, "A", "available"), (2, "B", "booked")],
        "id bigint, test string, final_status string",
    )
    rates = {(r.id, r.booked, r.available, r.occupancy_rate) for r in O.occupancy_overall(f).collect()}
    assert rates == {(1, 2, 1, 66), (2, 1, 0, 100)}


def test_posting_day_is_utc_and_occupancy_day_is_local(spark):
    r = raw(spark, [("2019-07-01 00:30", "adult", 1, "A", "2019-06-20 10:00")])
    s = P.prepare_schedule(r)
    assert [x.appointment_date for x in Po.first_posting(s).collect()] == [date(2019, 6, 30)]
    final = s.select("id", "test", "appointment", F.lit("booked").alias("final_status"))
    assert [x.appointment_day for x in O.occupancy_daily(final).collect()] == [date(2019, 7, 1)]


def test_skipped_and_repeated_wall_times_are_rejected(spark):
    r = raw(spark, [
        ("2019-03-31 01:30", "adult", 1, "A", "2019-03-20 10:00"),
        ("2019-10-27 01:30", "adult", 1, "A", "2019-03-20 10:00"),
        ("2019-02-30 09:00", "adult", 1, "A", "2019-03-20 10:00"),
        ("25:10", "adult", 1, "A", "2019-03-20 10:00"),
        ("2019-04-01 09:00", "adult", None, "A", "2019-03-20 10:00"),
        ("2019-04-01 09:00", "adult", 1, None, "2019-03-20 10:00"),
        ("2019-04-01 09:00", "adult", 1, "A", "2019-03-20 10:00:00"),
        ("2019-04-01 09:00", "adult", 1, "A", "2019-03-20 10:00"),
    ])
    reasons = sorted(x.reason for x in P.invalid_rows(r).collect())
    assert reasons == sorted([
        "nonexistent_local_time", "ambiguous_local_time", "bad_appointment", "bad_appointment",
        "null_id", "null_test", "bad_grab",
    ])
    assert P.prepare_schedule(r).count() == 1


def test_two_texts_of_one_instant_give_one_row(spark):
    r = raw(spark, [
        ("2019-04-01 09:00", None, 1, "A", "2019-03-20 10:00"),
        ("2019-04-01 09:00:00", "adult", 1, "A", "2019-03-20 10:00"),
    ])
    rows = P.prepare_schedule(r).collect()
    assert len(rows) == 1 and rows[0].age_group == "adult"
    assert rows[0].appointment == ts("2019-04-01 08:00")


def test_summer_booking_has_exact_previous_grab(spark):
    r = raw(spark, [
        ("2019-04-02 12:00", "adult", 1, "A", "2019-04-01 08:00"),
        ("2019-04-02 13:00", "adult", 1, "A", "2019-04-01 08:00"),
        ("2019-04-02 13:00", "adult", 1, "A", "2019-04-01 09:00"),
    ])
    acts = L.activity_from_schedule(P.prepare_schedule(r), past_only=False).collect()
    assert [(a.grab, a.previous_grab, a.action) for a in acts] == [
        (ts("2019-04-01 09:00"), ts("2019-04-01 08:00"), "book")
    ]


def test_missing_column_and_empty_input(spark):
    r = worked_raw(spark)
    with pytest.raises(ValueError):
        P.prepare_schedule(r.drop("test_type"))
    empty = P.prepare_schedule(r.limit(0))
    assert empty.count() == 0
    assert L.history(empty).count() == 0
    assert L.final_status_from_schedule(empty).count() == 0


def test_tied_waves_rank_earlier_time_first(spark):
    first = spark.createDataFrame(
        [(1, "A", ts("2019-05-01 09:00"), ts("2019-03-11 00:00")),
         (1, "A", ts("2019-05-01 09:10"), ts("2019-03-11 00:00")),
         (1, "A", ts("2019-05-02 09:00"), ts("2019-03-15 07:00")),
         (2, "B", ts("2019-05-02 09:00"), ts("2019-03-14 07:00"))],
        "id bigint, test string, appointment timestamp_ntz, first_appearance timestamp_ntz",
    )
    waves = [(w.wave, w.first_appearance) for w in Po.posting_waves(first).orderBy("wave").collect()]
    assert waves == [(1, ts("2019-03-14 07:00")), (2, ts("2019-03-15 07:00"))]


def test_wave_horizon_is_the_latest_starting_group(spark):
    # Wave 1 opens windows 40 (starting later) and 50 (starting earlier).
    w = spark.createDataFrame(
        [(1, "A", ts("2019-05-10 09:00"), ts("2019-03-14 07:00"), 40),
         (1, "A", ts("2019-05-01 09:00"), ts("2019-03-14 07:00"), 50)],
        "id bigint, test string, appointment timestamp_ntz, first_appearance timestamp_ntz, open_window int",
    )
    waves = spark.createDataFrame([(1, ts("2019-03-14 07:00"), 2)], "wave int, first_appearance timestamp_ntz, slots bigint")
    rows = {(r.scope, r.horizon) for r in Po.wave_open_window(w, waves).collect()}
    assert rows == {("1", 40), ("1+2", 40)}


def test_histogram_edges(spark):
    v = spark.createDataFrame([(0.0,), (160.0,), (161.0,), (None,), (2.0,)], "x double")
    bins = {r.bin: r["count"] for r in Pr.histogram(v, "x", 0, 160, 80).collect()}
    assert len(bins) == 80 and bins[0] == 1 and bins[1] == 1 and bins[79] == 1
    assert sum(bins.values()) == 3


def test_time_extent_spans(spark):
    s = schedule(spark, [
        (1, "A", "2019-04-01 09:00", "2019-03-20 10:00"),
        (1, "A", "2019-04-01 10:30", "2019-03-20 11:30"),
    ])
    r = Pr.time_extent(s).first()
    assert r.rows == 2 and r.grab_span_seconds == 5400 and r.appointment_span_seconds == 5400
    empty = Pr.time_extent(s.limit(0)).first()
    assert empty.rows == 0 and empty.first_grab is None


def test_weekly_spine_starting_on_monday(spark):
    # Padded start 2019-03-11 (a Monday) appears once.
    s = schedule(spark, [
        (1, "A", "2019-03-11 05:00", "2019-03-01 10:00"),
        (1, "A", "2019-03-20 12:00", "2019-03-01 10:00"),
    ])
    points = [r.point for r in Sp.time_spine(s, "W").orderBy("point").collect()]
    assert points == [ts("2019-03-11 00:00"), ts("2019-03-18 00:00"), ts("2019-03-20 00:00")]
    with pytest.raises(ValueError):
        Sp.time_spine(s, "M")
