"""Stored pages parse back into the rows they were rendered from."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from slotwatch.sources import pages as PG

PAGES_DDL = "page_id bigint, grab timestamp_ntz, kind string, age_group string, url string, status int, html string"
G = datetime(2019, 3, 20, 10, 0)
BASE = "https://booking.example.net/"

# Made-up portal pages for the test.
LISTING = """<html><body><div class="container">
<div class="search-result row"><div class="search-result-content col-md-3 col-xs-6"><h3>
  North &amp; Co Clinic
</h3><a href="https://north.example.org/">Website</a><button class="btn" onclick="goToAddress('52.1','-1.2')">
   1 Road,
   Town
</button></div><div class="search-result-content col-md-3 col-xs-12 col-lg-4"><a href="start.php?id=11">Book</a></div></div>
<div class="search-result row"><div class="search-result-content col-md-3 col-xs-6"><h3>St. Ann&rsquo;s</h3>
<button onclick="">2 Lane</button></div><div class="search-result-content col-md-3 col-xs-12 col-lg-4"><a href="start.php?id=12">Book</a></div></div>
<div class="search-result row"><div class="search-result-content col-md-3 col-xs-6"><h3>Cut off"""
CENTER = """<html><body><div class="container text-center"><div class="col-sm-8"><h4>
 INR Test </h4><a href="timescreen.php?id=11&amp;type=2">Select</a></div>
<div class="col-sm-8"><h4>Cancel Appointment</h4><a href="cancel.php?id=11">Cancel</a></div></div></body></html>"""
SLOTS = """<html><body><div id="timescreen"><div class="timescreen-day" data-date=" 2019-04-11 ">
<ul><li data-time="10:15 "><span>10:15</span></li><li data-time="10:30"></li></ul></div>
<div class="timescreen-day" data-date="2019-04-12"><ul><li data-time="14:45"></li></ul></div></div></body></html>"""


def _pages(spark):
    return spark.createDataFrame([
        (1, G, "listing", "adult", BASE + "search.php?age=adult", 200, LISTING),
        (2, G, "center", None, BASE + "start.php?id=11", 200, CENTER),
        (3, G, "slots", None, BASE + "timescreen.php?id=11&type=2", 200, SLOTS),
        (4, G, "slots", None, BASE + "timescreen.php?id=11&type=2", 200, SLOTS),
        (5, G, "center", None, BASE + "start.php?id=12", 500, "<html>error</html>"),
        (6, G, "slots", None, BASE + "timescreen.php?id=99&type=1", 200, "<html><body>nothing</body></html>"),
        (7, G, "listing", "child", BASE + "search.php?age=child", 200, "<html></html>"),
    ], PAGES_DDL)


def test_extract_centers(spark):
    rows = PG.extract_centers(_pages(spark)).orderBy("position").collect()
    assert [(r.position, r.id) for r in rows] == [(1, 11), (2, 12)]
    a, b = rows
    assert a.name == "\n  North & Co Clinic\n" and a.web == "https://north.example.org/"
    assert (a.latitude, a.longitude) == (52.1, -1.2) and a.address == "1 Road,   Town"
    assert a.appointments_url == BASE + "start.php?id=11"
    assert b.name == "St. Ann’s" and b.web is None and b.latitude is None and b.address == "2 Lane"


def test_tiles_and_slots(spark):
    tiles = PG.extract_test_types(_pages(spark)).collect()
    assert [(t.position, t.test, t.href) for t in tiles] == [(1, "INR Test", "timescreen.php?id=11&type=2")]
    slots = sorted((s.page_id, s.position, s.appointment_time) for s in PG.extract_slots(_pages(spark)).collect())
    assert slots[:3] == [(3, 1, "2019-04-11 10:15"), (3, 2, "2019-04-11 10:30"), (3, 3, "2019-04-12 14:45")]


def test_error_rows_and_assembly(spark):
    errors = sorted((r.page_id, r.error) for r in PG.page_errors(_pages(spark)).collect())
    assert errors == [(6, "no timescreen block"), (7, "no result blocks")]
    snap = sorted(tuple(r) for r in PG.assemble_snapshot(_pages(spark)).collect())
    assert snap == [
        ("2019-04-11 10:15", "adult", 11, "INR Test", "2019-03-20 10:00"),
        ("2019-04-11 10:30", "adult", 11, "INR Test", "2019-03-20 10:00"),
        ("2019-04-12 14:45", "adult", 11, "INR Test", "2019-03-20 10:00"),
    ]


def test_parsed_pages_are_joined_without_a_broadcast(spark):
    # By the size of their files, parsed tables of millions of rows look small.
    plan = PG.assemble_snapshot(_pages(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan and plan.count("SortMergeJoin") == 2


def test_pages_are_parsed_a_few_at_a_time(monkeypatch):
    import pandas as pd

    monkeypatch.setattr(PG, "PAGES_AT_ONCE", 2)
    pages = pd.DataFrame({"page_id": range(5), "grab": [G] * 5, "url": ["u"] * 5, "html": [SLOTS] * 5})
    columns = PG._columns(PG._SLOTS_RAW)
    parts = list(PG._mapper(PG._slot_rows, columns)(iter([pages])))
    assert [len(p) for p in parts] == [6, 6, 3]
    assert [p for part in parts for p in part["page_id"]] == [k for k in range(5) for _ in range(3)]


def test_listed_times_are_not_shuffled_one_by_one(spark):
    # A made-up slot without a time keeps its row, and a page stored twice adds none.
    odd = SLOTS.replace('data-time="14:45"', "")
    pages = _pages(spark).withColumn("html", F.when(F.col("kind") == "slots", F.replace("html", F.lit(SLOTS), F.lit(odd))).otherwise(F.col("html")))
    snapshot = PG.assemble_snapshot(pages)
    assert sorted((r.appointment_time or "" for r in snapshot.collect())) == ["", "2019-04-11 10:15", "2019-04-11 10:30"]
    plan = snapshot._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(appointment_time" not in plan
