"""Rows as read, repeats included, give the activity of the prepared schedule."""

from __future__ import annotations

from slotwatch.operators import lifecycle as L
from tests.builders import schedule

ROWS = [
    (1, "A", "2019-01-15 10:30", "2019-01-15 08:00"),
    (1, "A", "2019-01-15 10:30", "2019-01-15 10:00"),
    (1, "A", "2019-01-15 09:00", "2019-01-15 09:00"),
    (1, "A", "2019-01-15 12:00", "2019-01-15 11:00"),
]


def test_activity_ignores_repeated_rows(spark):
    once = sorted(tuple(r) for r in L.activity_from_schedule(schedule(spark, ROWS)).collect())
    assert len(once) > 0
    assert sorted(tuple(r) for r in L.activity_from_schedule(schedule(spark, ROWS * 3)).collect()) == once
