"""Ingest loses no file or row without a word; texts of times ignore the session zone."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from slotwatch.functions.time import minute_text, parse_time_text
from slotwatch.operators.profile import approx_cardinalities


def test_minute_text_in_a_skipped_hour(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        row = spark.range(1).select(minute_text(F.expr("TIMESTAMP_NTZ '2019-03-31 01:00:00'")), parse_time_text(F.lit("2019-03-31 01:00\n"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("2019-03-31 01:00", None)


def test_small_distinct_counts_are_exact(spark):
    sets = spark.range(99).select(*(F.xxhash64("id", F.lit(k)).alias(f"c{k}") for k in range(100)))
    assert {r["approx_distinct"] for r in approx_cardinalities(sets, sets.columns).collect()} == {99.0}
