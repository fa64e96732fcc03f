"""Nearest places, sooner appointments elsewhere and forecasts, on small rows."""

from __future__ import annotations

import math
import os
import random

from slotwatch.operators import outlook as O
from slotwatch.operators import waits as Wt
from slotwatch.operators.nearest import nearest_other
from slotwatch.operators.prepare import prepare_schedule
from tests.builders import schedule, ts


def _km(a, b):
    p, q, dl = math.radians(a[0]), math.radians(b[0]), math.radians(b[1] - a[1])
    return 2 * 6371 * math.asin(math.sqrt(math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(dl / 2) ** 2))


def test_nearest_other_equals_all_pairs(spark):
    rng = random.Random(3)
    spots = [(52 + rng.gauss(0, 10 ** -k), -1.5 + rng.gauss(0, 10 ** -k)) for k in range(5) for _ in range(12)]
    spots += [(-40.0, 178.5), (89.9, 10.0), (89.9, -170.0), (0.0, 180.0), (0.0, -180.0)] + spots[:4] + spots[:2]
    rows = [(i, "AB"[i % 3 == 0], *s) for i, s in enumerate(spots)] + [(500, "alone", 1.0, 1.0)]
    got = {(r["id"], r["test"]): r for r in nearest_other(spark.createDataFrame(rows, "id long, test string, latitude double, longitude double"), "test").collect()}
    assert set(got) == {(i, t) for i, t, *_ in rows if t != "alone"}
    for i, t, *at in rows[:-1]:
        near = min((round(_km(at, o), 6), j) for j, u, *o in rows if u == t and j != i)
        found = got[i, t]
        assert math.isclose(found["distance_km"], near[0], abs_tol=1e-5)
        assert found["other_id"] == near[1] or near[0] > 1e-6 and math.isclose(_km(at, rows[found["other_id"]][2:]), near[0], abs_tol=1e-5)


def test_sooner_at_the_nearest_center(spark):
    listed = schedule(spark, [
        (1, "A", "2019-03-05 12:00", "2019-03-01 08:00"), (2, "A", "2019-03-04 12:00", "2019-03-01 08:00"),
        (1, "A", "2019-03-05 12:00", "2019-03-01 09:00"), (2, "A", "2019-03-06 12:00", "2019-03-01 09:00"),
        (1, "A", "2019-03-05 12:00", "2019-03-01 10:00"), (3, "A", "2019-03-02 12:00", "2019-03-01 11:00"),
        (4, "A", "2019-03-02 12:00", "2019-03-01 11:00"),
    ])
    centers = spark.createDataFrame(
        [(1, "g", 52.0, -1.0), (2, "g", 52.1, -1.0), (3, "g", 53.0, -1.0), (4, "g", None, -1.0)],
        "center_id long, grab_time string, latitude double, longitude double",
    )
    got = {r["id"]: r for r in O.nearest_alternative_wait(Wt.next_free_wait(listed), centers).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1]["other_id"], got[1]["runs"], got[1]["sooner_runs"], got[1]["mean_gain_hours"]) == (2, 2, 1, 24.0)
    assert (got[3]["other_id"], got[3]["runs"], got[3]["sooner_runs"], got[3]["mean_gain_hours"]) == (2, 0, 0, None)


def _daily(last_hour):
    """Ten days of runs, one every six hours, that list noon slots three days ahead."""
    rows = []
    for h in range(0, 240, 6):
        grab = f"2019-03-{1 + h // 24:02d} {h % 24:02d}:00"
        slots = [f"2019-03-{1 + h // 24 + d:02d} 12:00" for d in range(4)]
        rows += [(1, "A", s, grab) for s in (slots if h < last_hour else ["2019-04-01 12:00"])]
    return rows


def test_forecast_reads_nothing_younger_than_a_day(spark):
    got = {r["grab"]: r for r in O.wait_forecast(schedule(spark, _daily(240))).collect()}
    assert len(got) == 28 and all(r["predicted_hours"] == r["actual_hours"] for r in got.values())
    changed = {r["grab"]: r for r in O.wait_forecast(schedule(spark, _daily(204))).collect()}
    day_later = ts("2019-03-10 12:00")
    assert all(changed[g]["predicted_hours"] == r["predicted_hours"] for g, r in got.items() if g < day_later)
