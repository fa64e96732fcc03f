"""The corpus pipeline from end to end on a small table of made-up texts with all kinds of odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, times int, size int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(4)
    text = lambda n: " ".join(draw.choice("kalomidesu") + draw.choice("aeiou") + str(draw.randrange(400)) for _ in range(n))
    good = [text(60) for _ in range(120)]
    item = text(30)
    rows = [(k, t) for k, t in enumerate(good)]
    rows += [(200 + k, "!! ".join(text(60).upper().split())) for k in range(120)]  # rejected
    rows += [(400 + k, good[5]) for k in range(8)] + [(410, good[6] + " end")]  # copies
    rows += [(7, good[7]), (7, good[7])]  # repeated rows
    rows += [(500, f"{text(40)} {item} {text(40)}")]  # holds a benchmark item
    rows += [(None, text(50)), (None, text(70)), (600, None), (601, ""), (602, " ")]
    table = [(k, t, None, None if (k or 0) % 5 == 0 else f"s{(k or 0) % 3}", None, "mine", 1, k) for k, t in rows]
    where = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(table, DOCS).write.parquet(f"{where}/documents.parquet")
    labels = [(k, 1, 0) for k in range(120)] + [(200 + k, 0, 0) for k in range(120)] + [(None, 0, 0), (3, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{where}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{where}/benchmark.parquet")
    return where


def test_each_stage_on_odd_rows(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = []
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        assert k == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns, name
        ids.append(Counter(r[0] for r in docs.select("doc_id").collect()))
    good, alone, clean, mixed, sharded = ids
    assert set(range(120)) <= set(good) and not set(range(200, 320)) & set(good)
    assert not {410, *range(400, 408)} & set(alone) and set(range(120)) <= set(alone)
    assert alone[7] == 1 and alone[None] == 2
    assert 500 in alone and 500 not in clean and set(alone) - {500} == set(clean)
    assert mixed[None] >= 1 and set(mixed) <= set(clean)
    assert sharded == mixed


def test_an_empty_table(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
