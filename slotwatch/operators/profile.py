"""Profiling of the schedule: centers, tests, counts, histograms, extents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwatch.functions import time as T
from slotwatch.keys import SERIES

SCHEDULE_COLUMNS = ["id", "test", "age_group", "appointment", "grab"]


def center_info(schedule: DataFrame) -> DataFrame:
    """Distinct (id, age_group, test); a null age group is a value of its own."""
    return schedule.select("id", "age_group", "test").distinct()


def cardinalities(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null values per column, one row each."""
    columns = columns or SCHEDULE_COLUMNS
    counts = df.agg(*[F.countDistinct(c).alias(c) for c in columns])
    return counts.unpivot([], columns, "column", "distinct_count")


def approx_cardinalities(df: DataFrame, columns: list[str] | None = None, size: int = 14) -> DataFrame:
    """Distinct counts per column from theta sketches of 2**``size`` hashes, for
    inputs too large for an exact count: exact up to about that many values,
    with a relative error of about 2**(-size / 2) beyond."""
    columns = columns or SCHEDULE_COLUMNS
    counts = df.agg(*[F.round(F.theta_sketch_estimate(F.theta_sketch_agg(F.col(c).cast("string"), size))).cast("double").alias(c) for c in columns])
    return counts.unpivot([], columns, "column", "approx_distinct")


def distinct_values(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The distinct non-null values of each column, as text."""
    columns = columns or ["age_group", "test"]
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column", "value"
    )
    return long.filter(F.col("value").isNotNull()).distinct()


def center_sets(schedule: DataFrame) -> DataFrame:
    """The sorted sets of age groups and of tests of each center."""
    return schedule.groupBy("id").agg(
        F.sort_array(F.collect_set("age_group")).alias("age_groups"),
        F.sort_array(F.collect_set("test")).alias("tests"),
    )


def slot_counts(schedule: DataFrame) -> DataFrame:
    """Distinct appointments per series."""
    return schedule.groupBy(*SERIES).agg(F.countDistinct("appointment").alias("slots"))


def _ranked(df: DataFrame, order: list[str]) -> DataFrame:
    # One row per center: a global order over a table of centers.
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*[F.col(c).asc() for c in order])))


def centers_by_test_types(schedule: DataFrame) -> DataFrame:
    """Centers by number of test types, fewest first, then id."""
    counts = schedule.groupBy("id").agg(F.countDistinct("test").alias("n_tests"))
    return _ranked(counts, ["n_tests", "id"])


def centers_by_records(schedule: DataFrame) -> DataFrame:
    """Centers by number of schedule rows, fewest first, then id."""
    counts = schedule.groupBy("id").agg(F.count(F.lit(1)).alias("records"))
    return _ranked(counts, ["records", "id"])


def center_summary(schedule: DataFrame) -> DataFrame:
    """Per center, test count and record count, ranked by tests, records, id."""
    counts = schedule.groupBy("id").agg(
        F.countDistinct("test").alias("n_tests"), F.count(F.lit(1)).alias("records")
    )
    return _ranked(counts, ["n_tests", "records", "id"])


def center_profile(schedule: DataFrame) -> DataFrame:
    """One descriptive row per center: age groups and tests offered, rows,
    distinct slots, first and last grab."""
    return schedule.groupBy("id").agg(
        F.sort_array(F.collect_set("age_group")).alias("age_groups"),
        F.sort_array(F.collect_set("test")).alias("tests"),
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("test", "appointment").alias("slots"),
        F.min("grab").alias("first_grab"),
        F.max("grab").alias("last_grab"),
    )


def histogram(values: DataFrame, column: str, lo: float, hi: float, bins: int) -> DataFrame:
    """Equal-width bin counts of ``column`` over ``[lo, hi]``.

    Bin ``i`` covers ``[lo + i*w, lo + (i+1)*w)``; the last bin also holds
    ``hi``. Values outside the range and nulls are ignored; empty bins count 0.
    """
    spark: SparkSession = values.sparkSession
    v = F.col(column).cast("double")
    bucket = F.width_bucket(v, F.lit(float(lo)), F.lit(float(hi)), F.lit(bins))
    binned = (
        values.filter(v.isNotNull() & (v >= lo) & (v <= hi))
        .select(F.least(bucket, F.lit(bins)).cast("int").alias("_b"))
        .groupBy("_b")
        .agg(F.count(F.lit(1)).alias("count"))
        .select((F.col("_b") - 1).alias("bin"), "count")
    )
    width = (float(hi) - float(lo)) / bins
    grid = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(float(lo)) + F.col("id") * F.lit(width)).alias("lower"),
        (F.lit(float(lo)) + (F.col("id") + 1) * F.lit(width)).alias("upper"),
    )
    return grid.join(F.broadcast(binned), "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def time_extent(schedule: DataFrame) -> DataFrame:
    """Rows, and first, last and span in seconds of grab and appointment."""
    ext = schedule.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("grab").alias("first_grab"),
        F.max("grab").alias("last_grab"),
        F.min("appointment").alias("first_appointment"),
        F.max("appointment").alias("last_appointment"),
    )
    return ext.select(
        "rows",
        "first_grab",
        "last_grab",
        T.seconds_between("first_grab", "last_grab").alias("grab_span_seconds"),
        "first_appointment",
        "last_appointment",
        T.seconds_between("first_appointment", "last_appointment").alias("appointment_span_seconds"),
    )


def grab_times(schedule: DataFrame, offset: int = 100, n: int = 5) -> DataFrame:
    """Positions ``offset + 1`` to ``offset + n`` of the distinct grabs in
    time order (one row per run at most before the slice)."""
    grabs = schedule.select("grab").distinct()
    ranked = grabs.withColumn("position", F.row_number().over(Window.orderBy("grab")))
    return ranked.filter((F.col("position") > offset) & (F.col("position") <= offset + n)).select(
        "position", "grab"
    )


def snapshot_yield(schedule: DataFrame, tz: str = "Europe/London") -> DataFrame:
    """Per series and grab: distinct slot times and distinct local days listed.

    Slot times are counted within their local day first, so only one distinct
    count is needed. Repeated rows change nothing.
    """
    by_day = schedule.groupBy(*SERIES, "grab", T.local_date("appointment", tz).alias("_day")).agg(F.countDistinct("appointment").alias("slots"))
    return by_day.groupBy(*SERIES, "grab").agg(F.sum("slots").alias("slots"), F.count(F.lit(1)).alias("days"))
