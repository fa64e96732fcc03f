"""Plan shape of the core queries, session time-zone invariance, and the
raising mode of preparation."""

from __future__ import annotations

import os

import pytest

from slotwatch.operators import lifecycle as L
from slotwatch.operators import prepare as P
from slotwatch.plans import catalog
from tests.builders import raw, worked_raw
from tests.conftest import data_root

CORE = ["prepare_schedule", "history", "final_status", "activity", "occupancy", "first_appearance",
        "snapshot_yield", "next_free_wait", "wave_open_window", "center_profile_report"]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_and_no_cartesian_product(spark, name):
    df = getattr(catalog, name)(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df)
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


EARLY = ["first_appearance", "first_posting", "slot_counts", "grab_times", "time_spine_day", "snapshot_yield", "final_status", "history"]


def _shuffle_inputs(node) -> tuple[bool, list[str]]:
    """Whether files are scanned below a plan node, and what feeds the first shuffles above these scans."""
    children = [node.children().apply(k) for k in range(node.children().size())]
    below = [_shuffle_inputs(c) for c in children]
    scans, inputs = "parquet" in node.nodeName() or any(s for s, _ in below), [n for _, names in below for n in names]
    if scans and not inputs and node.nodeName() == "Exchange":
        inputs = [children[0].nodeName()]
    return scans, inputs


@pytest.mark.parametrize("name", EARLY)
def test_rows_are_aggregated_before_they_are_shuffled(spark, name):
    df = getattr(catalog, name)(spark, os.path.join(data_root(), "sf0.001"))
    scans, inputs = _shuffle_inputs(df._jdf.queryExecution().executedPlan().initialPlan())
    assert scans and inputs and all("Aggregate" in name for name in inputs)


def test_history_shuffles_no_run_times(spark):
    plan = _plan(catalog.history(spark, os.path.join(data_root(), "sf0.001")))
    assert "SortMergeJoin" not in plan and "Window" not in plan
    # Slots cross the shuffle with words of bits; the only times are their own and their first sighting.
    assert "collect_list(grab" not in plan


def test_results_do_not_depend_on_session_time_zone(spark):
    rows = {}
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "Asia/Tokyo", "America/Los_Angeles"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            sched = P.prepare_schedule(worked_raw(spark))
            rows[zone] = (
                sorted(tuple(r) for r in L.history(sched).collect()),
                sorted(tuple(r) for r in L.activity_from_schedule(sched).collect()),
                sorted(tuple(r) for r in sched.collect()),
            )
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows["UTC"] == rows["Asia/Tokyo"] == rows["America/Los_Angeles"]


def test_raising_mode(spark):
    good = worked_raw(spark)
    assert P.prepare_schedule(good, on_invalid="raise").count() == P.prepare_schedule(good).count()
    bad = good.unionByName(raw(spark, [("2019-03-31 01:30", "adult", 1, "A", "2019-03-20 10:00")]))
    with pytest.raises(ValueError, match="nonexistent_local_time"):
        P.prepare_schedule(bad, on_invalid="raise")
