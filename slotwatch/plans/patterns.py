"""Ready-to-run queries on booking, posting and collection patterns over a
folder of tables, as in ``catalog``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwatch.operators import lifecycle as L
from slotwatch.operators import outlook as O
from slotwatch.operators import patterns as Pt
from slotwatch.operators import posting as Po
from slotwatch.operators import prepare as P
from slotwatch.operators import supply as Su
from slotwatch.operators import waits as Wt
from slotwatch.plans import catalog
from slotwatch.plans.catalog import table
from slotwatch.plans.workspace import checkpoint_root
from slotwatch.sources import pages as PG

# Snapshots of slots near their time, whose bookings can be watched to the end.
SHORT_NOTICE = "short_notice_slots"


def _by_slot(spark: SparkSession, data_dir: str, name: str = "free_slots") -> tuple[DataFrame, int | None, DataFrame]:
    """The sightings of a snapshot table, each once and by slot, the bound on its
    (series, grab) pairs, and these pairs, found where the rows are read and stored."""
    seen = P.sightings(table(spark, data_dir, name))
    return L.sightings_by_slot(seen.rows, seen.runs), seen.series_grab_bound, L.stored_series_grabs(seen.rows)


def availability_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of runs during which each slot was free."""
    return Pt.availability_intervals(*_by_slot(spark, data_dir))


def booking_lead_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of how far ahead short-notice slots get booked."""
    seen, bound, grabs = _by_slot(spark, data_dir, SHORT_NOTICE)
    changes = L.activity_from_schedule(seen, as_of=P.last_grab(grabs), series_grab_bound=bound, grabs=grabs)
    return Pt.booking_lead_quantiles(changes)


def series_availability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How reliably each series lists free short-notice slots, by local day."""
    return Pt.series_availability_daily(P.prepare_schedule(table(spark, data_dir, SHORT_NOTICE)))


def weekly_booking_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """When patients book and cancel, by local weekday and hour."""
    seen, bound, grabs = _by_slot(spark, data_dir)
    changes = L.activity_from_schedule(seen, past_only=False, since_first_seen=True, series_grab_bound=bound, grabs=grabs)
    return Pt.weekly_booking_pattern(grabs, changes)


def collection_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each run listed or missed, and the gap before it."""
    raw = catalog.raw_snapshots(spark, data_dir)
    return Pt.collection_health(raw, table(spark, data_dir, "centers"), P.prepare_schedule(raw))


def posting_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far ahead and at what hour each series opens a new day."""
    return Pt.posting_rules(catalog.open_window(spark, data_dir))


def booking_speed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How quickly each center's new slots get booked, quickest first."""
    slots = L.first_bookings(*_by_slot(spark, data_dir))
    return Pt.booking_speed(slots, table(spark, data_dir, "centers"))


def booking_speed_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features of a center go with quicker booking."""
    return Pt.booking_speed_predictors(booking_speed_report(spark, data_dir))


def page_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots rebuilt from stored pages, compared with the snapshot table."""
    pages = table(spark, data_dir, "portal_pages")
    checkpoint_root(spark)
    # Preparing reads its input more than once; the pages are parsed only once.
    rebuilt = PG.assemble_snapshot(pages).checkpoint()
    return Pt.page_snapshot_audit(pages, P.prepare_schedule(rebuilt), catalog.schedule(spark, data_dir))


def slot_stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free short-notice slots posted, given back, booked and passed between runs."""
    return Su.slot_stock_ledger(*_by_slot(spark, data_dir, SHORT_NOTICE))


def unused_slots_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the short-notice slots still free will probably go unused."""
    sched, bound = P.prepare_schedule_bounded(table(spark, data_dir, SHORT_NOTICE))
    return Su.unused_slots_forecast(sched, L.final_status_from_schedule(sched, series_grab_bound=bound))


def shared_test_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the tests of a center share their short-notice slots."""
    sched, bound = P.prepare_schedule_bounded(table(spark, data_dir, SHORT_NOTICE))
    return Su.shared_test_slots(Po.first_appearance(sched), L.activity_from_schedule(sched, series_grab_bound=bound))


def nearest_alternative_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether patients would be seen sooner at the nearest other center."""
    waits = Wt.next_free_wait(P.sightings(table(spark, data_dir, SHORT_NOTICE)).rows)
    return O.nearest_alternative_wait(waits, table(spark, data_dir, "centers"))


def wait_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' wait in the last week, forecast a day ahead."""
    return O.wait_forecast(P.sightings(table(spark, data_dir, SHORT_NOTICE)).rows)


def earlier_slot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each time a series offered an earlier appointment than at its run before."""
    waits = Wt.next_free_wait(P.sightings(table(spark, data_dir, SHORT_NOTICE)).rows)
    return O.earlier_slots(O.with_row_before(waits))
