"""From raw snapshot rows to the typed schedule, and simple selections on it.

The raw table has one row per free slot seen at one run, all text except the
center id. The schedule has one row per distinct (id, test, appointment, grab)
with both times as UTC ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from slotwatch.functions import time as T
from slotwatch.functions.joins import fits
from slotwatch.keys import DEFAULT_TZ, SLOT
from slotwatch.plans.workspace import checkpoint_root

REQUIRED_RAW = ["appointment_time", "age_group", "center_id", "test_type", "grab_time"]

# Reasons a raw row is rejected, in the order they are checked.
REASONS = [
    "null_id",
    "null_test",
    "bad_grab",
    "bad_appointment",
    "nonexistent_local_time",
    "ambiguous_local_time",
]


def require_columns(df: DataFrame, columns: list[str], what: str = "input") -> None:
    """Raise ``ValueError`` naming the columns ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def _time_columns(text: Column, tz: str) -> list[Column]:
    """``_utc`` and ``_time_reason`` (null when valid) of an appointment text."""
    wall = T.parse_time_text(text, with_seconds=True)
    return [
        T.to_utc(wall, tz).alias("_utc"),
        F.when(wall.isNull(), F.lit("bad_appointment"))
        .when(T.is_nonexistent(wall, tz), F.lit("nonexistent_local_time"))
        .when(T.is_ambiguous(wall, tz), F.lit("ambiguous_local_time"))
        .alias("_time_reason"),
    ]


def _grab_column(text: Column) -> Column:
    return T.parse_time_text(text, with_seconds=False).alias("_grab")


def value_lookup(raw: DataFrame, tz: str) -> DataFrame:
    """Distinct values of the three text columns that need work, tagged by
    column (``a`` appointment, ``g`` grab, ``age`` age group, ``s`` series
    key, kept only for counting), with what that work gives: ``_utc`` and
    ``_time_reason`` of an appointment text, ``_grab`` of a grab text,
    ``_age_rank`` (ascending order) of an age group.

    Its size is bounded by distinct values (appointment texts by the minutes
    of the calendar span, grab texts by the runs), not by rows.
    """
    tagged = raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("a").alias("kind"), F.col("appointment_time").alias("text")),
                F.struct(F.lit("g").alias("kind"), F.col("grab_time").alias("text")),
                F.struct(F.lit("age").alias("kind"), F.col("age_group").alias("text")),
                F.struct(
                    F.lit("s").alias("kind"),
                    F.concat_ws("\u0001", F.col("center_id").cast("string"), F.col("test_type")).alias("text"),
                ),
            )
        ).alias("v")
    ).select("v.kind", "v.text").distinct()
    is_a = F.col("kind") == "a"
    # The wall time is parsed once and reused by every check.
    walls = tagged.withColumn("_wall", F.when(is_a, T.parse_time_text("text", with_seconds=True)))
    utc = walls.withColumn("_utc", T.to_utc("_wall", tz))
    rank = F.when(
        (F.col("kind") == "age") & F.col("text").isNotNull(),
        # Only age groups are ranked together; other texts spread over all tasks.
        F.row_number().over(
            Window.partitionBy("kind", F.when(F.col("kind") != "age", F.col("text"))).orderBy(F.col("text").asc_nulls_last())
        ),
    )
    return utc.select(
        "kind",
        "text",
        "_utc",
        F.when(is_a & F.col("_wall").isNull(), F.lit("bad_appointment"))
        .when(is_a & (T.to_wall("_utc", tz) != F.col("_wall")), F.lit("nonexistent_local_time"))
        .when(is_a & T.is_ambiguous("_wall", tz), F.lit("ambiguous_local_time"))
        .alias("_time_reason"),
        F.when(F.col("kind") == "g", T.parse_time_text("text", with_seconds=False)).alias("_grab"),
        rank.cast("int").alias("_age_rank"),
    )


def _probe(raw: DataFrame, lookup: DataFrame, kind: str, column: str, keep: list[str]) -> DataFrame:
    """Left join of ``raw`` with the lookup rows of one kind on the text.

    The hash table is keyed by a 64-bit hash of the text (a null text hashes
    to the seed), and the text itself is compared as a residual condition,
    so the match is exact while each probe hashes one long.
    """
    side = lookup.filter(F.col("kind") == kind).select(
        F.xxhash64("text").alias("_h"), F.col("text").alias("_t"), *keep
    )
    cond = (F.xxhash64(raw[column]) == side["_h"]) & raw[column].eqNullSafe(side["_t"])
    return raw.join(F.broadcast(side), cond, "left").drop("_h", "_t")


def _checked(raw: DataFrame, tz: str, ages: bool = True) -> tuple[DataFrame, DataFrame | None]:
    """Raw rows plus the parsed times and the first failing check (null if
    valid), and with ``ages`` ``_age_rank`` (order rank of the age group).

    Time-zone conversion and the checks for skipped and repeated hours are the
    costly part of preparation. They depend on the text only, and distinct
    texts are far fewer than rows, so they are evaluated once per distinct
    value into a lookup, which is checkpointed to the shared checkpoint
    folder (one job, lineage cut) and joined back by broadcast: every row then
    costs a few hash probes. When the lookup exceeds the broadcast bound, the
    work is done inline on every row instead. Returns the rows and the lookup
    (None when it was not used).
    """
    checkpoint_root(raw.sparkSession)
    lookup = value_lookup(raw, tz).checkpoint(eager=True)
    used_lookup = fits(lookup)
    if used_lookup:
        df = _probe(raw, lookup, "a", "appointment_time", ["_utc", "_time_reason"])
        df = _probe(df, lookup, "g", "grab_time", ["_grab"])
        if ages:
            df = _probe(df, lookup, "age", "age_group", ["_age_rank"])
    else:
        df = raw.select(
            *raw.columns,
            *_time_columns(F.col("appointment_time"), tz),
            _grab_column(F.col("grab_time")),
        )
    reason: Column = (
        F.when(F.col("center_id").isNull(), F.lit("null_id"))
        .when(F.col("test_type").isNull(), F.lit("null_test"))
        .when(F.col("_grab").isNull(), F.lit("bad_grab"))
        .otherwise(F.col("_time_reason"))
    )
    return df.withColumn("_reason", reason), (lookup if used_lookup else None)


def invalid_rows(raw: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Raw rows that ``prepare_schedule`` rejects, each with its reason.

    Repeated rows are kept, so the result can be written as a quarantine
    table and compared with the input one row for one row.
    """
    require_columns(raw, REQUIRED_RAW, "raw snapshot")
    checked, _ = _checked(raw, tz)
    return (
        checked.filter(F.col("_reason").isNotNull())
        .withColumnRenamed("_reason", "reason")
        .drop("_utc", "_time_reason", "_grab", "_age_rank")
    )


def invalid_counts(raw: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Number of rejected raw rows per reason (only reasons that occur)."""
    return invalid_rows(raw, tz).groupBy("reason").count().withColumnRenamed("count", "rows")


def _prepare(raw: DataFrame, tz: str, counts: Observation | str | None = None) -> tuple[DataFrame, DataFrame | None]:
    """The schedule and the value lookup it used (None when the work was
    done inline); see ``prepare_schedule``."""
    require_columns(raw, REQUIRED_RAW, "raw snapshot")
    checked, values = _checked(raw, tz)
    if counts is not None:
        checked = checked.observe(counts, *[F.count_if(F.col("_reason") == r).alias(r) for r in REASONS])
    return _schedule_from_checked(checked, values), values


def _typed(checked: DataFrame, *more: str) -> DataFrame:
    """The valid rows: slot, grab and ``more`` columns."""
    return checked.filter(F.col("_reason").isNull()).select(
        F.col("center_id").cast("bigint").alias("id"),
        F.col("test_type").alias("test"),
        F.col("_utc").alias("appointment"),
        F.col("_grab").alias("grab"),
        *more,
    )


@dataclass(frozen=True)
class Sightings:
    """Valid raw rows as typed (id, test, appointment, grab), repeats included.

    They serve every result that repeated rows cannot change. No row has been
    shuffled yet, so such a result is aggregated where the rows are read.
    ``runs`` holds the run times of the table (``grab``), each once, maybe with
    some at which no row was valid; ``series_grab_bound`` is a proven upper bound
    on the distinct (series, grab) pairs. Both are None when there are too many
    distinct values to look up.
    """

    rows: DataFrame
    runs: DataFrame | None
    series_grab_bound: int | None


def sightings(raw: DataFrame, tz: str = DEFAULT_TZ) -> Sightings:
    """The valid rows of a raw table, by the rules of ``prepare_schedule``."""
    require_columns(raw, REQUIRED_RAW, "raw snapshot")
    checked, values = _checked(raw, tz, ages=False)
    runs = None if values is None else values.filter("_grab is not null").select(F.col("_grab").alias("grab")).distinct()
    return Sightings(_typed(checked), runs, _series_grab_bound(values))


def _schedule_from_checked(checked: DataFrame, values: DataFrame | None) -> DataFrame:
    typed = _typed(checked, "age_group" if values is None else "_age_rank").repartition(*SLOT)
    if values is not None:
        # Hash aggregation on the age rank, mapped back to the text after.
        ranked = typed.groupBy(*SLOT, "grab").agg(F.max("_age_rank").alias("_age_rank"))
        ages = F.broadcast(
            values.filter(F.col("kind") == "age").select(F.col("text").alias("age_group"), "_age_rank")
        )
        out = ranked.join(ages, "_age_rank", "left")
    else:
        out = typed.groupBy(*SLOT, "grab").agg(F.max("age_group").alias("age_group"))
    return out.select("id", "test", "age_group", "appointment", "grab")


def _series_grab_bound(values: DataFrame | None) -> int | None:
    """Distinct series keys times distinct grab texts, read off the small
    value lookup: a proven upper bound on the schedule's (series, grab)
    pairs."""
    if values is None:
        return None
    kinds = values.filter(F.col("kind").isin("s", "g")).groupBy("kind").count()
    counts = {r["kind"]: r["count"] for r in kinds.collect()}
    return counts.get("s", 0) * counts.get("g", 0)


def prepare_schedule_bounded(raw: DataFrame, tz: str = DEFAULT_TZ) -> tuple[DataFrame, int | None]:
    """``prepare_schedule`` plus a proven upper bound on the number of
    (series, grab) pairs of the schedule (None when unknown)."""
    schedule, values = _prepare(raw, tz)
    return schedule, _series_grab_bound(values)


def prepare_with_quarantine(raw: DataFrame, tz: str = DEFAULT_TZ) -> tuple[DataFrame, DataFrame, int | None]:
    """The schedule, the rejected raw rows with their reasons, and the bound
    of ``prepare_schedule_bounded``, all from one evaluation of the value
    lookup."""
    require_columns(raw, REQUIRED_RAW, "raw snapshot")
    checked, values = _checked(raw, tz)
    invalid = (
        checked.filter(F.col("_reason").isNotNull())
        .withColumnRenamed("_reason", "reason")
        .drop("_utc", "_time_reason", "_grab", "_age_rank")
    )
    return _schedule_from_checked(checked, values), invalid, _series_grab_bound(values)


def prepare_schedule(
    raw: DataFrame, tz: str = DEFAULT_TZ, on_invalid: str = "drop", counts: Observation | str | None = None
) -> DataFrame:
    """Typed, deduplicated schedule of free slots per run.

    Valid rows have a center id and test, a grab time ``yyyy-MM-dd HH:mm`` in
    UTC, and an appointment ``yyyy-MM-dd HH:mm[:ss]`` that is a real calendar
    time naming exactly one instant in ``tz``. Two texts of the same instant
    give one row; ``age_group`` is the largest non-null value of the key.

    The rows are hash-partitioned by slot before the dedup, so the dedup and
    every later per-slot aggregate or window reuse one shuffle; a slot has at
    most one row per run, so no partition can be skewed by a hot series.

    ``on_invalid='raise'`` fails with ``ValueError`` naming the first reason
    found instead of leaving invalid rows out (one small job that stops at
    the first invalid row).

    ``counts`` has the rejected rows counted by reason while the result is
    computed: an ``Observation`` holds them afterwards, and a name publishes them
    as observed metrics of the run.
    """
    if on_invalid not in ("drop", "raise"):
        raise ValueError(f"on_invalid must be 'drop' or 'raise', not {on_invalid!r}")
    if on_invalid == "raise":
        hit = invalid_rows(raw, tz).select("reason").limit(1).collect()
        if hit:
            raise ValueError(f"raw snapshot holds invalid rows, e.g. {hit[0]['reason']}")
    return _prepare(raw, tz, counts)[0]


def last_grab(schedule: DataFrame) -> Column:
    """Scalar subquery: the largest grab of the whole schedule."""
    return schedule.select(F.max("grab")).scalar()


def past_slots(schedule: DataFrame, as_of: Column | str | None = None) -> DataFrame:
    """Schedule rows whose appointment is at or before the cutoff, without the
    age group. The cutoff is ``as_of`` or else the last grab of the table."""
    cutoff = last_grab(schedule) if as_of is None else _as_time(as_of)
    return schedule.filter(F.col("appointment") <= cutoff).select("id", "test", "appointment", "grab")


def slice_series(
    schedule: DataFrame,
    id: int | None = None,
    test: str | None = None,
    after: str | None = None,
    before: str | None = None,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Rows of one center or series, optionally within an appointment range
    open at both ends whose bounds are wall times in ``tz``."""
    cond = F.lit(True)
    if id is not None:
        cond = cond & (F.col("id") == F.lit(id))
    if test is not None:
        cond = cond & (F.col("test") == F.lit(test))
    wall = T.to_wall("appointment", tz)
    if after is not None:
        cond = cond & (wall > F.lit(after).cast("timestamp_ntz"))
    if before is not None:
        cond = cond & (wall < F.lit(before).cast("timestamp_ntz"))
    return schedule.filter(cond)


def _as_time(value: Column | str) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp_ntz")
