"""Slot lifecycle: status history, final status, bookings and cancellations.

A snapshot lists free slots only, so a slot absent from a run of its series
reads as booked. The grabs of a series are the runs at which that series had
at least one listed slot; a run where its page failed does not exist for it.

Two forms are offered. The *dense* form materialises the history (every slot
at every grab of its series up to the slot time) and derives final status and
activity from it, exactly by definition. The *schedule* forms compute final
status and activity straight from the schedule without building the history,
whose size is slots x grabs: a booking happens at the series grab that follows
a sighting and lacks the slot, a cancellation at a sighting whose previous
series grab lacked it, and the final status is whether the slot was seen at
the last series grab before its time. Both give the same rows.

Plan shape: the history numbers all runs and holds the sightings of a slot as
bits, 64 runs a word, so that they are summed up where they are read. Activity
needs the prepared schedule, which arrives hash-partitioned by slot (see
``prepare_schedule``). The per-series tables are tiny (series x runs) and are
broadcast behind a size check, so the slot side never shuffles by series. A
slot's group is bounded by the number of runs, so no task can receive an
unbounded group even when one series holds a third of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwatch.functions import time as T
from slotwatch.functions.joins import join_lookup
from slotwatch.keys import AVAILABLE, BOOK, BOOKED, CANCEL, DEFAULT_TZ, SERIES, SLOT
from slotwatch.operators.prepare import last_grab, require_columns
from slotwatch.plans.workspace import checkpoint_root

SCHEDULE_COLUMNS = ["id", "test", "appointment", "grab"]
HISTORY_COLUMNS = ["id", "test", "appointment", "grab", "status"]
ACTIVITY_COLUMNS = ["id", "test", "appointment", "grab", "previous_grab", "action"]


# --------------------------------------------------------------------------
# Per-series grab tables (small: series x runs)


def series_grabs(schedule: DataFrame) -> DataFrame:
    """Distinct (id, test, grab): the runs that exist for each series."""
    return schedule.select(*SERIES, "grab").distinct()


def stored_series_grabs(schedule: DataFrame) -> DataFrame:
    """``series_grabs``, stored, for results that read them more than once."""
    checkpoint_root(schedule.sparkSession)
    return series_grabs(schedule).checkpoint()


def grab_neighbours(schedule: DataFrame) -> DataFrame:
    """Each series grab with the previous and next grab of the same series. The
    window is partitioned by series over the small grab table, so a partition
    holds at most one row per run."""
    w = Window.partitionBy(*SERIES).orderBy("grab")
    return series_grabs(schedule).select(
        *SERIES,
        "grab",
        F.lag("grab").over(w).alias("prev_grab"),
        F.lead("grab").over(w).alias("next_grab"),
    )


def with_neighbours(rows: DataFrame, grabs: DataFrame, known_rows: int | None = None) -> DataFrame:
    """``rows`` (id, test, grab and more) with the previous and next run of their
    series, ``prev_grab`` and ``next_grab``, null if there is none.

    ``grabs`` is the stored (id, test, grab) table of the series, ``known_rows`` a
    bound on its rows. The lookup holds 64 runs of a series in one row, as bits, so
    it can be broadcast where a table with a row per run could not, and ``rows``
    keep their partitioning.
    """
    runs = number_runs(grabs)
    by_word = Window.partitionBy(*SERIES).orderBy("word")
    words = grabs.join(F.broadcast(runs), "grab").groupBy(*SERIES, "word").agg(
        F.bit_or("mask").alias("_listed"), F.min("grab").alias("first"), F.max("grab").alias("last")
    ).select(*SERIES, "word", "_listed", F.lag("last").over(by_word).alias("_before"), F.lead("first").over(by_word).alias("_after"))
    numbered = rows.join(F.broadcast(runs.select("grab", "run", "word")), "grab")
    found = join_lookup(numbered, words, [*SERIES, "word"], known_rows=known_rows)
    # What is left of the word on either side of the row's own bit.
    bit, one = F.col("run").bitwiseAND(63), F.lit(1)
    later = F.call_function("shiftrightunsigned", F.call_function("shiftrightunsigned", F.col("_listed"), bit), one)
    earlier = F.call_function("shiftleft", F.call_function("shiftleft", F.col("_listed"), 63 - bit), one)
    trailing_zeros = F.bit_count(F.bitwise_not(later).bitwiseAND(later - 1))
    leading_zeros = 64 - F.length(F.bin(earlier))
    times = runs.agg(F.sort_array(F.collect_list("grab"))).scalar()
    return found.select(
        *rows.columns,
        F.when(earlier == 0, F.col("_before")).otherwise(F.get(times, F.col("run") - 1 - leading_zeros)).alias("prev_grab"),
        F.when(later == 0, F.col("_after")).otherwise(F.get(times, F.col("run") + 1 + trailing_zeros)).alias("next_grab"),
    )


def _series_grab_arrays(grabs: DataFrame) -> DataFrame:
    """One row per series with its grabs as a sorted array (at most one
    element per run)."""
    return grabs.groupBy(*SERIES).agg(F.sort_array(F.collect_list("grab")).alias("grabs"))


def _cutoff(schedule: DataFrame, past_only: bool, as_of: Column | str | None) -> Column | None:
    if as_of is not None:
        return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp_ntz")
    if past_only:
        return last_grab(schedule)
    return None


def _restrict(schedule: DataFrame, cutoff: Column | None) -> DataFrame:
    if cutoff is None:
        return schedule
    return schedule.filter(F.col("appointment") <= cutoff)


def _slots_with_series_grabs(schedule: DataFrame, cutoff: Column | None, bound: int | None = None) -> DataFrame:
    """Per slot: its last sighting up to its time, joined with the sorted grabs
    of its series."""
    slots = (
        _restrict(schedule, cutoff)
        .groupBy(*SLOT)
        .agg(
            F.max(F.when(F.col("grab") <= F.col("appointment"), F.col("grab"))).alias("last_seen"),
        )
    )
    grabs = series_grabs(schedule)
    return join_lookup(
        slots, _series_grab_arrays(grabs), SERIES, size_rows=grabs, salt_by="appointment", known_rows=bound
    )


def _grabs_up_to_slot() -> Column:
    """The series grabs at or before the slot time (sorted)."""
    return F.filter("grabs", lambda g: g <= F.col("appointment"))


# --------------------------------------------------------------------------
# Runs as bits


def number_runs(schedule: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """(grab, run, word, mask): every run time numbered from 0, with the word of
    64 runs it falls in and its bit there, stored.

    ``runs`` gives the run times if they are known already. The table has one row
    per run, at most one a minute, so it may always be broadcast.
    """
    checkpoint_root(schedule.sparkSession)
    times = schedule.select("grab").distinct() if runs is None else runs
    numbered = times.withColumn("run", F.row_number().over(Window.orderBy("grab")) - 1)
    word, bit = F.shiftright("run", 6), F.col("run").bitwiseAND(63)
    return numbered.select("grab", "run", word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("mask")).checkpoint()


def sightings_by_slot(rows: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Each (id, test, appointment, grab) of the valid rows once, those of a slot
    together, so that windows per slot need no further shuffle.

    The rows cross the shuffle as bits, up to 64 runs of a slot in one number.
    ``runs`` is as in ``history``.
    """
    numbered = number_runs(rows, runs).select("grab", "word", "mask")
    words = rows.select(*SLOT, "grab").join(F.broadcast(numbered), "grab").groupBy(*SLOT, "word").agg(F.bit_or("mask").alias("bits"))
    # Words grow back into rows, so the session's shuffle partitions are all used.
    width = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seen = words.repartition(width, *SLOT).join(F.broadcast(numbered), "word")
    return seen.filter(F.col("bits").bitwiseAND(F.col("mask")) != 0).select(*SLOT, "grab")


def _slot_bits(
    schedule: DataFrame, runs: DataFrame, past_only: bool, as_of: Column | str | None
) -> DataFrame:
    """Per slot: ``seen`` and ``listed``, the runs that listed the slot and those
    that listed any slot of its series, as maps from word to bits; and its first
    sighting.

    Sightings turn into bits where they are read, so 64 runs of a slot cross the
    shuffle as one number. The bits of the series are few (series x runs / 64),
    are stored once and also give the cutoff.
    """
    bits = schedule.select(*SLOT, "grab").join(F.broadcast(runs), "grab")
    series = bits.groupBy(*SERIES, "word").agg(F.bit_or("mask").alias("bits"), F.max("grab").alias("last")).checkpoint()
    if as_of is not None or past_only:
        cutoff = series.select(F.max("last")).scalar() if as_of is None else _cutoff(schedule, past_only, as_of)
        bits = bits.filter(F.col("appointment") <= cutoff)
    words = bits.groupBy(*SLOT, "word").agg(F.bit_or("mask").alias("bits"), F.min("grab").alias("first"))
    as_map = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
    # A slot grows into a row per run, so slots are spread over the session's
    # shuffle partitions, not over the few that their own size would call for.
    width = int(schedule.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = words.repartition(width, *SLOT).groupBy(*SLOT).agg(as_map.alias("seen"), F.min("first").alias("first_seen"))
    listed = series.repartition(*SERIES).groupBy(*SERIES).agg(as_map.alias("listed"))
    return join_lookup(slots, listed, SERIES, size_rows=series, salt_by="appointment")


# --------------------------------------------------------------------------
# History


def history(
    schedule: DataFrame,
    past_only: bool = True,
    as_of: Column | str | None = None,
    since_first_seen: bool = False,
    runs: DataFrame | None = None,
) -> DataFrame:
    """Status of every slot at every grab of its series up to the slot time.

    ``available`` when the slot was listed at that grab, else ``booked``; a
    grab equal to the slot time counts. With ``past_only`` only slots at or
    before the last grab of the whole schedule are kept (``as_of`` pins that
    cutoff). With ``since_first_seen`` each slot starts at its first sighting,
    so a slot not yet posted does not read as booked.

    The rows come from bits: a run of the series has a row, and the slot's own
    bit is its status. Repeated schedule rows change nothing. ``runs`` gives the
    run times (``grab``) if they are known, which saves finding them.
    """
    return _history(schedule, number_runs(schedule, runs), past_only, as_of, since_first_seen).select(*HISTORY_COLUMNS)


def _history(schedule: DataFrame, runs: DataFrame, past_only: bool, as_of: Column | str | None, since_first_seen: bool) -> DataFrame:
    """History rows with the bits of their slot and all columns of ``runs``."""
    require_columns(schedule, SCHEDULE_COLUMNS, "schedule")
    slots = _slot_bits(schedule, runs.select("grab", "word", "mask"), past_only, as_of)
    words = slots.select("*", F.explode("listed").alias("word", "listed_bits"))
    words = words.withColumn("seen_bits", F.coalesce(F.try_element_at("seen", "word"), F.lit(0)))
    rows = words.join(F.broadcast(runs), "word").filter(
        (F.col("listed_bits").bitwiseAND(F.col("mask")) != 0) & (F.col("grab") <= F.col("appointment"))
    )
    if since_first_seen:
        rows = rows.filter(F.col("grab") >= F.col("first_seen"))
    booked = F.col("seen_bits").bitwiseAND(F.col("mask")) == 0
    return rows.withColumn("status", F.when(booked, F.lit(BOOKED)).otherwise(F.lit(AVAILABLE)))


def history_dense(
    schedule: DataFrame,
    past_only: bool = True,
    as_of: Column | str | None = None,
    since_first_seen: bool = False,
) -> DataFrame:
    """History by its definition: every slot paired with every series grab at
    or before it (an equi-join on the series with a range condition), then a
    left join to the sightings. Slower; kept as the reference form for tests
    of ``history``."""
    cutoff = _cutoff(schedule, past_only, as_of)
    sched = _restrict(schedule, cutoff).select(*SLOT, "grab")
    slots = sched.groupBy(*SLOT).agg(F.min("grab").alias("first_seen"))
    grabs = series_grabs(schedule).withColumnRenamed("grab", "g")
    pairs = slots.join(grabs, SERIES).filter(F.col("g") <= F.col("appointment"))
    if since_first_seen:
        pairs = pairs.filter(F.col("g") >= F.col("first_seen"))
    seen = sched.withColumnRenamed("grab", "g").withColumn("_seen", F.lit(True))
    return pairs.join(seen, SLOT + ["g"], "left").select(
        *SLOT,
        F.col("g").alias("grab"),
        F.when(F.col("_seen"), F.lit(AVAILABLE)).otherwise(F.lit(BOOKED)).alias("status"),
    )


# --------------------------------------------------------------------------
# Final status


def final_status(history_df: DataFrame) -> DataFrame:
    """Each slot's last grab in the history and its status there."""
    require_columns(history_df, HISTORY_COLUMNS, "history")
    return history_df.groupBy(*SLOT).agg(
        F.max("grab").alias("last_grab"),
        F.max_by("status", "grab").alias("final_status"),
    )


def final_status_from_schedule(
    schedule: DataFrame,
    past_only: bool = True,
    as_of: Column | str | None = None,
    series_grab_bound: int | None = None,
) -> DataFrame:
    """Final status without building the history: the last series grab at or
    before the slot, and ``available`` exactly when the slot was seen there."""
    require_columns(schedule, SCHEDULE_COLUMNS, "schedule")
    cutoff = _cutoff(schedule, past_only, as_of)
    up_to = _slots_with_series_grabs(schedule, cutoff, series_grab_bound).withColumn("_up_to", _grabs_up_to_slot())
    last = F.element_at("_up_to", -1)
    return up_to.filter(F.size("_up_to") > 0).select(
        *SLOT,
        last.alias("last_grab"),
        F.when(F.col("last_seen") == last, F.lit(AVAILABLE)).otherwise(F.lit(BOOKED)).alias("final_status"),
    )


# --------------------------------------------------------------------------
# Activity


def activity(history_df: DataFrame) -> DataFrame:
    """One row per status change between consecutive grabs of a slot's
    history, dated at the later grab: available then booked is ``book``,
    booked then available is ``cancel``. A slot's first row never counts."""
    require_columns(history_df, HISTORY_COLUMNS, "history")
    w = Window.partitionBy(*SLOT).orderBy("grab")
    prev_status = F.lag("status").over(w)
    prev_grab = F.lag("grab").over(w)
    changed = history_df.select(
        *SLOT, "grab", "status", prev_status.alias("_prev_status"), prev_grab.alias("previous_grab")
    ).filter(F.col("_prev_status").isNotNull() & (F.col("_prev_status") != F.col("status")))
    return changed.select(
        *SLOT,
        "grab",
        "previous_grab",
        F.when(F.col("status") == BOOKED, F.lit(BOOK)).otherwise(F.lit(CANCEL)).alias("action"),
    )


def activity_from_schedule(
    schedule: DataFrame,
    past_only: bool = True,
    as_of: Column | str | None = None,
    since_first_seen: bool = False,
    series_grab_bound: int | None = None,
    grabs: DataFrame | None = None,
) -> DataFrame:
    """Bookings and cancellations without building the history.

    For each sighting at or before the slot time, with the previous and next
    grab of its series and the slot's previous and next sighting:

    * ``cancel`` at the sighting when the series had an earlier grab that did
      not list the slot (a first sighting counts unless ``since_first_seen``);
    * ``book`` at the next series grab when it is at or before the slot time
      and did not list the slot.

    Repeated schedule rows change nothing, so rows may come as read; those of
    past slots are then picked before anything is shuffled. ``grabs`` gives the
    (id, test, grab) table of the series when ``schedule`` holds only some of
    their slots.
    """
    require_columns(schedule, SCHEDULE_COLUMNS, "schedule")
    runs = stored_series_grabs(schedule) if grabs is None else grabs
    cutoff = _cutoff(runs if grabs is None else schedule, past_only, as_of)
    sightings = (
        _restrict(schedule, cutoff)
        .filter(F.col("grab") <= F.col("appointment"))
        .select(*SLOT, "grab")
        .distinct()
    )
    s = with_neighbours(sightings, runs, series_grab_bound)
    w = Window.partitionBy(*SLOT).orderBy("grab")
    s = s.withColumn("prev_seen", F.lag("grab").over(w)).withColumn("next_seen", F.lead("grab").over(w))

    missed_before = F.col("prev_grab").isNotNull() & (
        F.col("prev_seen").isNull() | (F.col("prev_seen") != F.col("prev_grab"))
    )
    if since_first_seen:
        missed_before = missed_before & F.col("prev_seen").isNotNull()
    missed_after = (
        F.col("next_grab").isNotNull()
        & (F.col("next_grab") <= F.col("appointment"))
        & (F.col("next_seen").isNull() | (F.col("next_seen") != F.col("next_grab")))
    )
    # One pass emits up to two events per sighting.
    events = F.filter(
        F.array(
            F.when(
                missed_before,
                F.struct(
                    F.col("grab").alias("grab"),
                    F.col("prev_grab").alias("previous_grab"),
                    F.lit(CANCEL).alias("action"),
                ),
            ),
            F.when(
                missed_after,
                F.struct(
                    F.col("next_grab").alias("grab"),
                    F.col("grab").alias("previous_grab"),
                    F.lit(BOOK).alias("action"),
                ),
            ),
        ),
        lambda e: e.isNotNull(),
    )
    return (
        s.select(*SLOT, F.explode(events).alias("e"))
        .select(*SLOT, "e.grab", "e.previous_grab", "e.action")
    )


def activity_between(sightings: DataFrame, compared: DataFrame) -> DataFrame:
    """Bookings and cancellations at some runs only: ``compared`` has their series,
    ``grab`` and ``previous_grab``, the run of the series before it (null if none).

    ``sightings`` has all rows of both runs, maybe more, maybe repeated. A slot
    listed at one of the two alone was booked or given back in between.
    """
    pairs = compared.filter("previous_grab is not null").select(*SERIES, F.col("grab").alias("run"), "previous_grab")
    sides = pairs.select("*", F.inline(F.array(
        F.struct(F.col("run").alias("grab"), F.lit(True).alias("now")),
        F.struct(F.col("previous_grab").alias("grab"), F.lit(False).alias("now")),
    )))
    seen = join_lookup(sightings.select(*SLOT, "grab"), sides, [*SERIES, "grab"]).filter("run <= appointment")
    slots = seen.groupBy(*SLOT, "run", "previous_grab").agg(F.bool_or("now").alias("now"), F.bool_and("now").alias("only_now"))
    return slots.filter("only_now or not now").select(
        *SLOT, F.col("run").alias("grab"), "previous_grab", F.when(F.col("now"), F.lit(CANCEL)).otherwise(F.lit(BOOK)).alias("action")
    )


def first_action(activity_df: DataFrame) -> DataFrame:
    """Each slot's earliest booking or cancellation."""
    require_columns(activity_df, ACTIVITY_COLUMNS, "activity")
    return activity_df.groupBy(*SLOT).agg(
        F.min("grab").alias("grab"), F.min_by("action", "grab").alias("action")
    )


def first_bookings(schedule: DataFrame, series_grab_bound: int | None = None, grabs: DataFrame | None = None) -> DataFrame:
    """Per slot listed by its time: ``posted``, its first sighting; ``booked``,
    the first run of its series after that which misses it (null if none up to
    the slot time); ``last_seen``, the last run up to the slot time that lists it;
    and ``at_start``, whether the first run of the series lists it already.
    ``grabs`` gives the stored (id, test, grab) table of the series if it is known."""
    require_columns(schedule, SCHEDULE_COLUMNS, "schedule")
    grabs = stored_series_grabs(schedule) if grabs is None else grabs
    seen = with_neighbours(schedule.select(*SLOT, "grab"), grabs, series_grab_bound)
    next_seen = F.lead("grab").over(Window.partitionBy(*SLOT).orderBy("grab"))
    # The first run that misses a slot follows one that lists it.
    missed = (F.col("next_grab") <= F.col("appointment")) & ~F.col("_next_seen").eqNullSafe(F.col("next_grab"))
    return seen.withColumn("_next_seen", next_seen).groupBy(*SLOT).agg(
        F.min("grab").alias("posted"),
        F.min(F.when(missed, F.col("next_grab"))).alias("booked"),
        F.max(F.when(F.col("grab") <= F.col("appointment"), F.col("grab"))).alias("last_seen"),
        F.bool_or(F.col("prev_grab").isNull()).alias("at_start"),
    ).filter("posted <= appointment")


# --------------------------------------------------------------------------
# Bucketed status


_GRAINS = {"hour": 1, "3hour": 3, "day": 24}


def _bucket(grain: str, tz: str) -> Column:
    if grain not in _GRAINS:
        raise ValueError(f"grain must be one of {sorted(_GRAINS)}, not {grain!r}")
    wall = T.to_wall("grab", tz)
    return T.midnight(wall) if grain == "day" else T.floor_hours(wall, _GRAINS[grain])


def bucket_status(history_df: DataFrame, grain: str = "hour", tz: str = DEFAULT_TZ) -> DataFrame:
    """Each history row with the local bucket of its grab (one hour, three
    hours or one day, as a wall time) and whether the slot was booked at any
    grab of that bucket. The window is per slot and bucket, a group of at most
    a day of runs."""
    require_columns(history_df, HISTORY_COLUMNS, "history")
    w = Window.partitionBy(*SLOT, "bucket")
    return history_df.withColumn("bucket", _bucket(grain, tz)).withColumn(
        "bucket_booked", F.bool_or(F.col("status") == BOOKED).over(w)
    )


def bucket_status_from_schedule(
    schedule: DataFrame, grain: str = "hour", tz: str = DEFAULT_TZ, past_only: bool = True, runs: DataFrame | None = None
) -> DataFrame:
    """``bucket_status`` of the history of a schedule, without a window over it.

    A bucket is a mask over the numbered runs, the same for all slots, in one
    part per word. The slot was booked in it when a run of the mask and of its
    series lacks the slot's bit. Only in the bucket that the slot's own time cuts
    short are runs looked at singly.
    """
    numbered = number_runs(schedule, runs).withColumn("bucket", _bucket(grain, tz))
    parts = numbered.groupBy("bucket", "word").agg(
        F.bit_or("mask").alias("bits"), F.max("grab").alias("last"), F.collect_list(F.struct("grab", "mask")).alias("runs")
    )
    buckets = parts.groupBy("bucket").agg(F.collect_list(F.struct("word", "bits", "last", "runs")).alias("parts"))

    def booked(part: Column) -> Column:
        listed, seen = (F.coalesce(F.try_element_at(c, part["word"]), F.lit(0)) for c in ("listed", "seen"))
        missed = listed.bitwiseAND(F.bitwise_not(seen))
        singly = F.exists(part["runs"], lambda r: (r["grab"] <= F.col("appointment")) & (missed.bitwiseAND(r["mask"]) != 0))
        return F.when(part["last"] <= F.col("appointment"), missed.bitwiseAND(part["bits"]) != 0).otherwise(singly)

    rows = _history(schedule, numbered, past_only, None, False).join(F.broadcast(buckets), "bucket")
    return rows.select(*HISTORY_COLUMNS, "bucket", F.exists("parts", booked).alias("bucket_booked"))


# --------------------------------------------------------------------------
# Counts and chart data


def status_counts(final: DataFrame) -> DataFrame:
    """Slots per series and final status; absent statuses have no row."""
    return final.groupBy(*SERIES, "final_status").agg(F.count(F.lit(1)).alias("slots"))


def activity_counts(activity_df: DataFrame) -> DataFrame:
    """Bookings and cancellations per series; absent actions have no row."""
    return activity_df.groupBy(*SERIES, "action").agg(F.count(F.lit(1)).alias("actions"))


def status_points_final(final: DataFrame) -> DataFrame:
    """Chart data: each slot coded 0 when left available, 1 when booked."""
    return final.select(
        *SLOT, F.when(F.col("final_status") == BOOKED, F.lit(1)).otherwise(F.lit(0)).alias("code")
    )


def status_points(df: DataFrame, label: str) -> DataFrame:
    """Chart data: distinct (appointment, grab) points per series and value
    of ``label`` (``status`` of a history, ``action`` of an activity)."""
    return df.select(*SERIES, label, "appointment", "grab").distinct()


def status_points_activity(activity_df: DataFrame) -> DataFrame:
    """Chart data: distinct (appointment, grab) points per series and action."""
    return status_points(activity_df, "action")
