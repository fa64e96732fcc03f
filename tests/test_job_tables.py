"""The tables and files that jobs write beside their result: rejected rows, pages and files, and stored runs."""

from __future__ import annotations

import glob
import os
from datetime import datetime

import pytest
from pyspark.sql import Observation

from slotwatch.operators import prepare as P
from slotwatch.operators.patterns import page_snapshot_audit
from slotwatch.plans import catalog, jobs
from slotwatch.plans.workspace import checkpoint_root
from slotwatch.sources import pages as PG
from tests.builders import raw, schedule
from tests.test_pages import _pages

HEADER = "grab timestamp;center id;test type;appointment timestamp;center age group"


def test_rejected_rows_are_counted_while_preparing(spark, small_dir):
    rows = raw(spark, [
        ("2019-04-01 09:00", "adult", 1, "A", "2019-03-20 10:00"), ("2019-04-01 09:00", "adult", None, "A", "2019-03-20 10:00"),
        ("2019-02-30 09:00", "adult", 1, "A", "2019-03-20 10:00"), ("2019-03-31 01:30", "adult", 1, "A", "2019-03-20 10:00"),
        ("soon", "adult", 1, "A", "2019-03-20 10:00"),
    ])
    counts = Observation()
    assert P.prepare_schedule(rows, counts=counts).count() == 1
    assert counts.get == {"null_id": 1, "null_test": 0, "bad_grab": 0, "bad_appointment": 2, "nonexistent_local_time": 1, "ambiguous_local_time": 0}
    counts = Observation()
    catalog.prepare_schedule(spark, small_dir, counts).write.format("noop").mode("overwrite").save()
    expected = {r["reason"]: r["rows"] for r in P.invalid_counts(catalog.raw_snapshots(spark, small_dir)).collect()}
    assert {k: n for k, n in counts.get.items() if n} == expected != {}


def _stored(runs):
    return {os.path.relpath(f, runs): os.stat(f).st_mtime_ns for f in glob.glob(f"{runs}/RUN-*/*")}


@pytest.mark.parametrize(("extract", "errors"), [
    (PG.extract_centers, {7: "no result blocks", 8: "no complete result block"}), (PG.extract_test_types, {}), (PG.extract_slots, {6: "no timescreen block"}),
])
def test_page_errors_are_stored(spark, scratch_dir, extract, errors):
    cut = [(8, datetime(2019, 3, 20, 10), "listing", "child", "search.php", 200, '<div class="search-result row"><h3>Cut off')]
    pages = _pages(spark).unionByName(spark.createDataFrame(cut, _pages(spark).schema))
    rows, _ = jobs.extract_pages(pages, extract, f"{scratch_dir}/pages")
    assert sorted(map(str, rows.collect())) == sorted(map(str, extract(pages).collect()))
    failed = spark.read.parquet(f"{scratch_dir}/pages/failed=1") if errors else None
    assert {r["page_id"]: r["error"] for r in (failed.collect() if errors else [])} == errors


@pytest.mark.parametrize(("job", "table"), [
    (jobs.extract_centers, "extract-centers"), (jobs.extract_test_types, "extract-test-types"), (jobs.extract_slots, "extract-slots"), (jobs.invalid_snapshot_rows, "quarantine"),
])
def test_each_query_leaves_its_table(spark, small_dir, job, table):
    folders = f"{checkpoint_root(spark)}/slotwatch/{table}-*".removeprefix("file:")
    before = set(glob.glob(folders))
    found = job(spark, small_dir).count()
    (new,) = set(glob.glob(folders)) - before
    kept = spark.read.parquet(f"{new}/invalid_rows" if table == "quarantine" else new)
    assert kept.where("error is null" if "error" in kept.columns else "true").count() == found


def test_the_audit_ignores_the_session_zone(spark):
    when = datetime(2019, 3, 31, 1, 10, 30)  # in the hour that London skips
    pages = spark.createDataFrame([(when,)], "grab timestamp_ntz")
    listed = schedule(spark, [(1, "A", "2019-04-02 10:00", "2019-03-31 01:10")])
    before, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for zone in ("UTC", "Europe/London"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.append([tuple(r) for r in page_snapshot_audit(pages, listed, listed).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == [[(datetime(2019, 3, 31, 1, 10), 1, "A", 1, 0, 0)]] * 2
