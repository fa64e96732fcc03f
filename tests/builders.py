"""Small hand-built inputs for tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

RAW_DDL = "appointment_time string, age_group string, center_id bigint, test_type string, grab_time string, run_file string"
SCHEDULE_DDL = "id bigint, test string, age_group string, appointment timestamp_ntz, grab timestamp_ntz"


def ts(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M")


def raw(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Raw snapshot rows (appointment text, age, id, test, grab text); the
    run file is derived from the grab text."""
    out = []
    for appt, age, cid, test, grab in rows:
        stamp = grab.replace(" ", "-").replace(":", "-") + "-00"
        out.append((appt, age, cid, test, grab, f"RUN-{stamp}/appointments-{stamp}.csv"))
    return spark.createDataFrame(out, RAW_DDL)


def schedule(spark: SparkSession, rows: list[tuple[int, str, str, str]]) -> DataFrame:
    """Schedule rows (id, test, appointment UTC text, grab UTC text)."""
    return spark.createDataFrame(
        [(i, t, "adult", ts(a), ts(g)) for i, t, a, g in rows], SCHEDULE_DDL
    )


# One series on one winter day (local time equals UTC): which appointment was
# listed at which grab.
WORKED_GRID = {
    "07:30": ["08:00"],
    "09:00": ["08:00", "09:00"],
    "09:30": ["08:00"],
    "10:30": ["08:00", "10:00"],
    "10:45": ["09:00"],
    "12:00": ["08:00", "09:00", "10:00", "11:00"],
}
DAY = "2019-01-15"


def worked_raw(spark: SparkSession) -> DataFrame:
    rows = []
    for appt, grabs in WORKED_GRID.items():
        for g in grabs:
            rows.append((f"{DAY} {appt}", "adult", 10000, "Blood Test", f"{DAY} {g}"))
    return raw(spark, rows)
