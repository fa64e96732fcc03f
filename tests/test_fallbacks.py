"""The ways taken when a lookup table is over the broadcast bound (inline
time parsing, salted shuffle joins) give the same rows as the broadcast
ways."""

from __future__ import annotations

import pytest

from slotwatch.functions import joins
from slotwatch.operators import lifecycle as L
from slotwatch.operators import prepare as P
from tests.builders import raw, worked_raw


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture
def inputs(spark):
    extra = raw(spark, [
        ("2019-03-31 01:30", "adult", 10000, "Blood Test", "2019-01-15 08:00"),
        ("2019-01-15 11:00:00", None, 10000, "Blood Test", "2019-01-15 09:00"),
        ("bad", "adult", 10000, "Blood Test", "2019-01-15 09:00"),
        ("2019-01-15 09:00", "child", 10001, "INR Test", "2019-01-15 10:00"),
    ])
    return worked_raw(spark).unionByName(extra)


def _all(raw_rows):
    sched, bound = P.prepare_schedule_bounded(raw_rows)
    return [
        _rows(sched),
        _rows(P.invalid_rows(raw_rows)),
        _rows(L.history(sched, past_only=False)),
        _rows(L.final_status_from_schedule(sched, past_only=False)),
        _rows(L.activity_from_schedule(sched, past_only=False)),
    ], bound


def test_over_bound_ways_equal_broadcast_ways(spark, inputs, monkeypatch):
    broadcast, bound = _all(inputs)
    assert bound is not None
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    fallback, no_bound = _all(inputs)
    assert no_bound is None
    assert fallback == broadcast
