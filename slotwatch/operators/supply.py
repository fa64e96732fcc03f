"""Supply and demand of free slots: stock accounts, expected waste, slots that tests share.

All inputs are prepared schedules (see ``prepare_schedule``) unless a function
says otherwise; their rows lie together by slot, so what is done per slot needs
no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwatch.functions import time as T
from slotwatch.keys import AVAILABLE, BOOK, DEFAULT_TZ, SERIES, SLOT
from slotwatch.operators.lifecycle import grab_neighbours, stored_series_grabs, with_neighbours
from slotwatch.operators.prepare import last_grab

ENTRIES = ("opening", "posted", "returned", "booked", "passed", "closing")


def slot_stock_ledger(
    schedule: DataFrame, series_grab_bound: int | None = None, grabs: DataFrame | None = None
) -> DataFrame:
    """Per series and run but its first: the stock of free slots at the run
    before and at this one, and what changed it in between.

    A slot not over yet is in stock when it is listed. A slot that comes in was
    ``posted`` if no earlier run listed it, else ``returned``. One that goes out
    has ``passed`` if its time came, else it was ``booked``. So opening + posted +
    returned - booked - passed = closing. ``grabs`` gives the (id, test, grab) table
    of the series if it is known already.
    """
    grabs = stored_series_grabs(schedule) if grabs is None else grabs
    stock = schedule.filter("appointment >= grab").select(*SLOT, "grab")
    seen = with_neighbours(stock, grabs, series_grab_bound)
    by_slot = Window.partitionBy(*SLOT).orderBy("grab")
    seen = seen.withColumns({"before": F.lag("grab").over(by_slot), "after": F.lead("grab").over(by_slot)})

    def entry(run: str, **when: Column) -> Column:
        counts = [F.coalesce(when.get(name, F.lit(False)), F.lit(False)).cast("int").alias(name) for name in ENTRIES]
        return F.struct(F.col(run).alias("grab"), *counts)

    # A sighting counts at its own run and, as opening stock, at the next one.
    came = ~F.col("before").eqNullSafe(F.col("prev_grab"))
    went = ~F.col("after").eqNullSafe(F.col("next_grab"))
    over = F.col("appointment") < F.col("next_grab")
    here = entry("grab", closing=F.lit(True), posted=F.col("before").isNull(), returned=F.col("before").isNotNull() & came)
    later = entry("next_grab", opening=F.lit(True), passed=over, booked=went & ~over)
    sums = seen.select(*SERIES, F.inline(F.array(here, later))).groupBy(*SERIES, "grab").agg(*(F.sum(n).alias(n) for n in ENTRIES))
    accounts = grab_neighbours(grabs).filter("prev_grab is not null").select(*SERIES, "grab", F.col("prev_grab").alias("previous_grab"))
    return accounts.join(sums, [*SERIES, "grab"], "left").fillna(0, list(ENTRIES))


def unused_slots_forecast(schedule: DataFrame, final: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per series and local day: slots free at the last run, and how many of them
    will probably go unused.

    A slot free so many whole days ahead goes unused as often as past slots of
    its series did that were free as many days ahead. ``final`` is the final
    status of the past slots. ``unknown`` counts slots without such an example.
    """
    lead = F.floor(T.seconds_between("grab", "appointment") / 86400).alias("lead")
    watched = schedule.filter("grab <= appointment").join(final.select(*SLOT, "final_status"), SLOT)
    rates = watched.groupBy(*SERIES, lead).agg(F.avg((F.col("final_status") == AVAILABLE).cast("double")).alias("rate"))
    last = last_grab(schedule)
    free = schedule.filter((F.col("grab") == last) & (F.col("appointment") > last))
    free = free.select(*SERIES, lead, T.local_date("appointment", tz).alias("day"))
    return free.join(rates, [*SERIES, "lead"], "left").groupBy(*SERIES, "day").agg(
        F.count(F.lit(1)).alias("free"),
        F.count_if(F.col("rate").isNull()).alias("unknown"),
        F.coalesce(F.sum("rate"), F.lit(0.0)).alias("expected_unused"),
    )


def shared_test_slots(first: DataFrame, activity: DataFrame) -> DataFrame:
    """Per center and pair of its tests: appointment times that both offer, those
    first listed at the same run, the bookings at shared times, and those seen in
    both tests at once.

    ``first`` is the first appearance of each slot. Many joint openings and
    bookings mean that the tests share their physical slots. Two tests meet on
    the same center and time only, a group of as many rows as the center has tests.
    """
    books = activity.filter(F.col("action") == BOOK).groupBy(*SLOT).agg(F.collect_set("grab").alias("books"))
    none = F.array().cast("array<timestamp_ntz>")
    slots = first.join(books, SLOT, "left").withColumn("books", F.coalesce("books", none))
    a, b = (slots.select("id", "appointment", *(F.col(c).alias(f"{c}_{x}") for c in ("test", "first_appearance", "books"))) for x in "ab")
    both = a.join(b, ["id", "appointment"]).filter("test_a < test_b").groupBy("id", "test_a", "test_b").agg(
        F.count(F.lit(1)).alias("shared_slots"),
        F.count_if(F.col("first_appearance_a") == F.col("first_appearance_b")).alias("opened_together"),
        F.sum(F.size(F.array_union("books_a", "books_b"))).alias("bookings"),
        F.sum(F.size(F.array_intersect("books_a", "books_b"))).alias("booked_together"),
    )
    tests = first.select(*SERIES).distinct()
    pairs = tests.withColumnRenamed("test", "test_a").join(tests.withColumnRenamed("test", "test_b"), "id").filter("test_a < test_b")
    return pairs.join(both, ["id", "test_a", "test_b"], "left").fillna(0)


DETAILS = ("name", "address", "web", "appointments_url", "age_group", "latitude", "longitude")


def center_versions(centers: DataFrame) -> DataFrame:
    """One row per center and stretch of its runs with equal details.

    ``centers`` holds the listed centers of each run (``grab_time`` as text). Of
    differing rows of one run the greatest counts. ``valid_to`` is null for the
    latest version. Runs that lack a center do not end its version; details that
    change back open a new one. A center has one row per run at most here.
    """
    grab = T.parse_time_text("grab_time", with_seconds=False).alias("grab")
    listed = centers.select("center_id", grab, F.struct(*DETAILS).alias("details")).filter("grab is not null")
    by_run = listed.groupBy("center_id", "grab").agg(F.max("details").alias("details"))
    in_time = Window.partitionBy("center_id").orderBy("grab")
    first, before = F.row_number().over(in_time) == 1, F.lag("details").over(in_time)
    opens = (first | ~F.col("details").eqNullSafe(before)).cast("int")
    numbered = by_run.withColumn("opens", opens).withColumn("version", F.sum("opens").over(in_time).cast("int"))
    versions = numbered.groupBy("center_id", "version").agg(
        F.min("grab").alias("valid_from"), F.count(F.lit(1)).alias("runs"), F.first("details").alias("details")
    )
    until = F.lead("valid_from").over(Window.partitionBy("center_id").orderBy("version"))
    return versions.select("center_id", "version", "valid_from", until.alias("valid_to"), "runs", "details.*")
