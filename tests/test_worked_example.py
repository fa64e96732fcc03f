"""The hand-worked case: one series, one winter day, four grabs."""

from __future__ import annotations

from slotwatch.operators import lifecycle as L
from slotwatch.operators import occupancy as O
from slotwatch.operators import posting as Po
from slotwatch.operators import prepare as P
from tests.builders import DAY, ts, worked_raw


def _t(hhmm: str):
    return ts(f"{DAY} {hhmm}")


def test_history_statuses(spark):
    sched = P.prepare_schedule(worked_raw(spark))
    hist = {(r.appointment, r.grab): r.status for r in L.history(sched).collect()}
    want = {
        ("09:00", "08:00"): "available", ("09:00", "09:00"): "available",
        ("09:30", "08:00"): "available", ("09:30", "09:00"): "booked",
        ("10:30", "08:00"): "available", ("10:30", "09:00"): "booked", ("10:30", "10:00"): "available",
        ("10:45", "08:00"): "booked", ("10:45", "09:00"): "available", ("10:45", "10:00"): "booked",
    }
    assert hist == {(_t(a), _t(g)): s for (a, g), s in want.items()}


def test_final_status_and_activity(spark):
    sched = P.prepare_schedule(worked_raw(spark))
    final = {r.appointment: (r.last_grab, r.final_status) for r in L.final_status_from_schedule(sched).collect()}
    assert final == {
        _t("09:00"): (_t("09:00"), "available"),
        _t("09:30"): (_t("09:00"), "booked"),
        _t("10:30"): (_t("10:00"), "available"),
        _t("10:45"): (_t("10:00"), "booked"),
    }
    acts = sorted((r.appointment, r.grab, r.previous_grab, r.action) for r in L.activity_from_schedule(sched).collect())
    assert acts == sorted([
        (_t("09:30"), _t("09:00"), _t("08:00"), "book"),
        (_t("10:30"), _t("09:00"), _t("08:00"), "book"),
        (_t("10:30"), _t("10:00"), _t("09:00"), "cancel"),
        (_t("10:45"), _t("09:00"), _t("08:00"), "cancel"),
        (_t("10:45"), _t("10:00"), _t("09:00"), "book"),
    ])


def test_occupancy_rates_are_fifty(spark):
    final = L.final_status_from_schedule(P.prepare_schedule(worked_raw(spark)))
    assert [r.occupancy_rate for r in O.occupancy_overall(final).collect()] == [50]
    assert [r.occupancy_rate for r in O.occupancy_daily(final).collect()] == [50]
    rates = {(r.occupancy_rate, r.daily_rate) for r in O.occupancy(final).collect()}
    assert rates == {(50, 50)}


def test_first_appearance(spark):
    first = {r.appointment: r.first_appearance for r in Po.first_appearance(P.prepare_schedule(worked_raw(spark))).collect()}
    assert first[_t("10:45")] == _t("09:00")
    assert {v for k, v in first.items() if k != _t("10:45")} == {_t("08:00")}


def test_past_slots_first_moves_the_cutoff(spark):
    sched = P.prepare_schedule(worked_raw(spark))
    hist = L.history(P.past_slots(sched))
    assert hist.count() == 4
    acts = L.activity_from_schedule(P.past_slots(sched)).collect()
    assert [(r.appointment, r.action) for r in acts] == [(_t("09:30"), "book")]
