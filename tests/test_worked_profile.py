"""Hand-worked cases of posting, profiles, supply and bookings: three made-up centers on a winter morning."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from slotwatch.operators import lifecycle as L
from slotwatch.operators import occupancy as O
from slotwatch.operators import posting as Po
from slotwatch.operators import prepare as P
from slotwatch.operators import profile as Pr
from slotwatch.operators import supply as Su
from slotwatch.plans.jobs import load_center_versions
from tests.builders import SCHEDULE_DDL, worked_raw

# Center, test, day and time of the slot, and the hours at which runs listed it.
LISTED = [
    (1, "A", 16, "09:00", [8, 9]), (1, "A", 16, "09:10", [9]), (1, "A", 17, "09:00", [9]), (1, "B", 16, "09:00", [8]),
    (2, "A", 18, "10:00", [10]), (2, "A", 18, "10:10", [10]), (3, "A", 16, "12:00", [8]), (3, "A", 16, "12:10", [8]),
]


def _at(hour: int, minute: int = 0, day: int = 15) -> datetime:
    return datetime(2019, 1, day, hour, minute)


def _texts(row: tuple) -> list[str]:
    return [str(value) for value in row]


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=_texts)


@pytest.fixture(scope="module")
def sched(spark):
    rows = [(i, t, "child" if i == 2 else "adult", _at(int(c[:2]), int(c[3:]), d), _at(g)) for i, t, d, c, grabs in LISTED for g in grabs]
    return spark.createDataFrame(rows, SCHEDULE_DDL)


@pytest.fixture(scope="module")
def worked(spark):
    return P.prepare_schedule(worked_raw(spark))


def test_posting(sched):
    first = Po.first_appearance(sched)
    windows = Po.open_window(first)
    assert _rows(windows, "id", "test", "appointment_date", "open_window") == sorted(
        ((i, t, date(2019, 1, d), 3 if i == 2 else d - 15) for i, t, d, _, _ in LISTED), key=_texts)
    assert _rows(Po.appearances_per_date(windows)) == [(1, 4), (2, 1)]
    assert _rows(Po.top_appearances(first, 2)) == [(1, _at(8), 4), (2, _at(9), 2)]
    waves = Po.posting_waves(first)
    cohorts = Po.wave_centers(first, waves)
    assert _rows(cohorts, "wave", "id") == [(1, 1), (2, 2)]
    assert _rows(Po.wave_overlap(cohorts)) == []
    assert _rows(Po.wave_overlap(cohorts.selectExpr("explode(array(1, 2)) AS wave", "id"))) == [(1,), (2,)]
    january = lambda *days: [date(2019, 1, d) for d in days]
    assert _rows(Po.wave_dates(windows, waves)) == [(1, 1, "A", january(16, 17)), (2, 2, "A", january(18))]
    assert _rows(Po.wave_dates(windows, waves, by="center")) == [(1, 1, january(16, 17)), (2, 2, january(18))]
    left = Po.remaining_centers(sched, cohorts)
    assert _rows(left) == [(3,)]
    assert _rows(Po.remaining_profile(first, left)) == [(3, ["A"], [_at(8)])]


def test_profiles(sched):
    assert _rows(Pr.center_info(sched)) == [(1, "adult", "A"), (1, "adult", "B"), (2, "child", "A"), (3, "adult", "A")]
    assert _rows(Pr.distinct_values(sched)) == [("age_group", "adult"), ("age_group", "child"), ("test", "A"), ("test", "B")]
    assert _rows(Pr.center_sets(sched)) == [(1, ["adult"], ["A", "B"]), (2, ["child"], ["A"]), (3, ["adult"], ["A"])]
    assert _rows(Pr.slot_counts(sched)) == [(1, "A", 3), (1, "B", 1), (2, "A", 2), (3, "A", 2)]
    assert _rows(Pr.centers_by_test_types(sched), "rank", "id", "n_tests") == [(1, 2, 1), (2, 3, 1), (3, 1, 2)]
    assert _rows(Pr.centers_by_records(sched), "rank", "id", "records") == [(1, 2, 2), (2, 3, 2), (3, 1, 5)]
    assert _rows(Pr.center_summary(sched), "rank", "id", "n_tests", "records") == [(1, 2, 1, 2), (2, 3, 1, 2), (3, 1, 2, 5)]
    assert _rows(Pr.grab_times(sched, offset=1, n=2)) == [(2, _at(9)), (3, _at(10))]
    assert _rows(Pr.snapshot_yield(sched.unionByName(sched))) == sorted(
        [(1, "A", _at(8), 1, 1), (1, "A", _at(9), 3, 2), (1, "B", _at(8), 1, 1), (2, "A", _at(10), 2, 1), (3, "A", _at(8), 2, 1)], key=_texts)
    one = P.slice_series(sched, id=1, test="A", after="2019-01-16 09:00", before="2019-01-17 09:00")
    assert _rows(one, "appointment", "grab") == [(_at(9, 10, 16), _at(9))]


def test_bookings(worked):
    final, acts = L.final_status_from_schedule(worked), L.activity_from_schedule(worked)
    assert _rows(L.first_action(acts), "appointment", "grab", "action") == [
        (_at(9, 30), _at(9), "book"), (_at(10, 30), _at(9), "book"), (_at(10, 45), _at(9), "cancel")]
    blocks = {(r.appointment, r.grab): (r.bucket, r.bucket_booked) for r in L.bucket_status_from_schedule(worked, "3hour").collect()}
    assert blocks[_at(10, 30), _at(8)] == (_at(6), False)
    assert blocks[_at(10, 30), _at(9)] == blocks[_at(10, 30), _at(10)] == (_at(9), True)
    assert blocks[_at(9), _at(9)] == (_at(9), False)
    assert {r.occupancy_rate for r in O.occupancy_hourly(final).collect()} == {50}
    assert _rows(L.status_counts(final), "final_status", "slots") == [("available", 2), ("booked", 2)]
    assert _rows(L.activity_counts(acts), "action", "actions") == [("book", 3), ("cancel", 2)]
    assert _rows(L.status_points_final(final), "appointment", "code") == [(_at(9), 0), (_at(9, 30), 1), (_at(10, 30), 0), (_at(10, 45), 1)]
    assert L.status_points_activity(acts.unionByName(acts)).count() == 5


def test_stock_ledger(worked):
    found = _rows(Su.slot_stock_ledger(worked), "grab", "previous_grab", *Su.ENTRIES)
    assert found == [(_at(9), _at(8), 4, 1, 0, 2, 0, 3), (_at(10), _at(9), 3, 0, 1, 1, 1, 2), (_at(11), _at(10), 2, 0, 0, 0, 1, 1)]


def test_center_versions_after_late_and_repeated_runs(spark, scratch_dir):
    ddl = "center_id long, grab_time string, name string, address string, web string, appointments_url string, age_group string, latitude double, longitude double"
    listed = lambda *runs: spark.createDataFrame([(1, f"2019-01-15 {h:02}:00", name, None, None, "u", "adult", 1.0, None) for h, name in runs], ddl)
    load = lambda *runs: _rows(load_center_versions(spark, listed(*runs), scratch_dir), "version", "valid_from", "valid_to", "runs", "name")
    first = load((8, "Old"), (9, "Old"), (11, "New"))
    assert first == [(1, _at(8), _at(11), 2, "Old"), (2, _at(11), None, 1, "New")]
    assert load((9, "Old"), (11, "New")) == first
    assert load((10, "Other"), (12, "Old")) == [
        (1, _at(8), _at(10), 2, "Old"), (2, _at(10), _at(11), 1, "Other"), (3, _at(11), _at(12), 1, "New"), (4, _at(12), None, 1, "Old")]
