"""The center registry: latest listing per center, idempotent merges."""

from __future__ import annotations

import os

from slotwatch.operators import registry as R

DDL = (
    "grab_time string, age_group string, center_id bigint, name string, web string, "
    "latitude double, longitude double, address string, appointments_url string"
)


def _rows(spark, rows):
    return spark.createDataFrame(rows, DDL)


def test_merges_are_idempotent_and_update_only_listed_centers(spark, scratch_dir):
    reg = os.path.join(scratch_dir, "registry")
    # Made-up centers listed at two runs; center 2 is renamed at the second.
    run1 = _rows(spark, [
        ("2019-03-20 10:00", "adult", 1, "North Clinic", None, 52.1, -1.2, "1 Road", "u1"),
        ("2019-03-20 10:00", "child", 2, "Kids Hub", None, 52.2, -1.3, "2 Lane", "u2"),
    ])
    run2 = _rows(spark, [
        ("2019-03-20 11:00", "child", 2, "Kids Hub West", "https://k.example.org/", 52.2, -1.3, "2 Lane", "u2"),
    ])
    first = {r.center_id: r for r in R.upsert_registry(spark, reg, run1).collect()}
    again = {r.center_id: r for r in R.upsert_registry(spark, reg, run1).collect()}
    assert first == again
    after = {r.center_id: r for r in R.upsert_registry(spark, reg, run2).collect()}
    assert after[1] == first[1]
    assert after[2].name == "Kids Hub West" and after[2].web == "https://k.example.org/"
    assert after[2].first_seen == first[2].first_seen and after[2].last_seen > first[2].last_seen


def test_ties_on_the_latest_run_take_the_greatest_values(spark):
    rows = _rows(spark, [
        ("2019-03-20 10:00", "adult", 1, "B name", None, 1.0, 1.0, "x", "u"),
        ("2019-03-20 10:00", "adult", 1, "A name", "w", 2.0, 2.0, "y", "u"),
        ("2019-03-20 10:00", "adult", 1, None, "w", 3.0, 3.0, "z", "u"),
    ])
    merged = R.merge_registry(None, R.center_rows(rows)).collect()
    assert len(merged) == 1 and merged[0].name == "B name"
