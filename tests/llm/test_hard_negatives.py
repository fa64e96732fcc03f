"""Mined negatives against a plain search over all pairs of made-up vectors."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from slotwatch.llm import hard_negatives
from slotwatch.llm.hard_negatives import Mining, mine_hard_negatives, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _plain(rows, every, how):
    rows = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label, _ in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    dot = lambda a, b: sum(x * y for x, y in zip(a, b, strict=False))
    out = []
    for i, label, v in rows:
        if i % every:
            continue
        scored = sorted({(-dot(v, w), j, m == label) for j, m, w in rows})
        positives = [(j, -s) for s, j, same in scored if same and j != i][: how.positives]
        for p, positive in positives:
            fit = [(j, -s) for s, j, same in scored if not same and how.low * positive <= -100 * s <= how.high * positive]
            out += [(i, p, rank, j, positive, s) for rank, (j, s) in enumerate(fit[: how.negatives], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    vector = lambda: [draw.choice([0.0, 0.25, 0.5, -0.5, draw.uniform(-1, 1)]) for _ in range(4)]
    rows = [(k, vector(), draw.choice([1, 1, 1, 2, 3]), "x") for k in range(200)]
    rows += [(1000 + k, rows[11][1], 1 + k % 2, None) for k in range(40)]  # one vector many times
    nan, inf = float("nan"), float("inf")
    rows += [rows[17], (None, vector(), 1, ""), (300, None, 1, ""), (301, vector(), None, ""), (302, [1.0, None, 1.0, 1.0], 1, ""), (303, [nan] * 4, 1, ""), (304, [inf] * 4, 1, "")]
    rows += [(305, [1.0], 2, ""), (310, [], 2, ""), (320, [0.0] * 4, 1, ""), (330, vector(), 77, "")]
    return rows


@pytest.mark.parametrize("small", [False, True])
@pytest.mark.parametrize("how", [Mining(), Mining(positives=2, negatives=4, low=10, high=100)])
def test_equals_plain_search(spark, rows, monkeypatch, how, small):
    if small:  # several blocks of anchors, few rows at a time
        monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", 30)
        monkeypatch.setattr(hard_negatives, "SCORES", 50)
    found = mine_hard_negatives(whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)), F.col("vec_id") % 10 == 0, how)
    assert sorted(tuple(r) for r in found.collect()) == _plain(rows, 10, how)


def test_large_components_stay_exact(spark):
    rows = [(0, [2.0**18, 1.0], 1, ""), (1, [2.0**18, 1.0], 1, ""), (2, [2.0**17 + 0.5, 3.0], 2, "")]
    found = mine_hard_negatives(whole_vectors(spark.createDataFrame(rows, SCHEMA)), F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == _plain(rows, 5, Mining())


def test_no_vectors(spark):
    assert mine_hard_negatives(whole_vectors(spark.createDataFrame([], SCHEMA)), F.lit(True)).count() == 0
