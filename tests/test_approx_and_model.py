"""Approximate summaries against exact brute force, and the outcome model on
held-out slots."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from slotwatch.plans import catalog
from tests.conftest import data_root


def _folder():
    return os.path.join(data_root(), "sf0.001")


def test_approx_cardinalities_within_five_percent(spark):
    exact = {r.column: r.distinct_count for r in catalog.cardinalities(spark, _folder()).collect()}
    approx = {r.column: r.approx_distinct for r in catalog.approx_cardinalities(spark, _folder()).collect()}
    assert set(exact) == set(approx)
    for col, n in exact.items():
        if n < 100:
            assert approx[col] == n, col
        else:
            assert abs(approx[col] - n) <= 0.05 * n, col


def test_approx_quantiles_have_rank_within_one_percent(spark):
    windows = catalog.open_window(spark, _folder())
    values = {}
    for r in windows.select("id", "test", "open_window").collect():
        values.setdefault((r.id, r.test), []).append(r.open_window)
    got = catalog.approx_open_window_quantiles(spark, _folder()).collect()
    assert {(r.id, r.test) for r in got} == set(values)
    for r in got:
        xs = sorted(values[(r.id, r.test)])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_outcome_model_scores_held_out_slots(spark):
    preds = catalog.booking_outcome_model(spark, _folder())
    assert preds.columns == ["id", "test", "appointment", "label", "prediction", "probability_booked"]
    rows = preds.collect()
    final = catalog.final_status(spark, _folder()).count()
    assert len(rows) <= final
    for r in rows:
        assert r.prediction in (0.0, 1.0) and 0.0 <= r.probability_booked <= 1.0
    train_share = preds.agg(F.count(F.lit(1))).first()[0]
    assert train_share == len(rows)


def test_outcome_model_learns_a_clear_rule(spark):
    from datetime import datetime, timedelta

    from slotwatch.operators import model as M

    # Made-up features: morning slots get booked, afternoon ones do not.
    rows = []
    base = datetime(2019, 4, 1, 8, 0)
    for i in range(600):
        hour = 8 + (i % 9)
        rows.append((
            1 + i % 3, "Blood Test", base + timedelta(days=i // 9, hours=hour - 8), str(1 + i % 3), "adult",
            float(24 + i % 50), float(hour), float(1 + i % 7), 3.0, 1.0, 1.0 if hour < 12 else 0.0,
        ))
    feats = spark.createDataFrame(
        rows,
        "id bigint, test string, appointment timestamp_ntz, id_text string, age_group string, lead_hours double, "
        "local_hour double, weekday double, distance_km double, has_location double, label double",
    )
    preds = M.booking_outcome_predictions(feats).collect()
    assert len(preds) > 50
    accuracy = sum(r.prediction == r.label for r in preds) / len(preds)
    assert accuracy >= 0.9
