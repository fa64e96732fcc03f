"""Whole jobs over a folder of tables: they write tables and files, then
return their result read back from what they wrote.

Outputs go to a fresh folder under the cluster's shared checkpoint root (see
``workspace``). Writing intermediate tables (schedule, history, ...) and
reading them back also cuts lineage, so a lost executor only recomputes the
stage it was running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.functions.time import minute_text
from slotwatch.keys import BOOK, CANCEL, SLOT
from slotwatch.operators import lifecycle as L
from slotwatch.operators import posting as Po
from slotwatch.operators import prepare as P
from slotwatch.operators import registry as R
from slotwatch.operators import supply as Su
from slotwatch.plans.catalog import raw_snapshots, table
from slotwatch.plans.workspace import new_work_dir
from slotwatch.sources import pages as PG
from slotwatch.sources import writers as W
from slotwatch.sources.store import latest_version, next_version_dir
from slotwatch.sources.writers import put_text


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def booking_history(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Raw snapshots to schedule, quarantine, history, final status and
    activity tables under ``out_dir``; returns them read back."""
    P.require_columns(raw, P.REQUIRED_RAW, "raw snapshot")
    prepared, invalid, bound = P.prepare_with_quarantine(raw)
    tables: dict[str, DataFrame] = {}
    tables["invalid"] = _save(invalid, f"{out_dir}/invalid_rows")
    schedule = _save(prepared, f"{out_dir}/schedule")
    tables["schedule"] = schedule
    tables["history"] = _save(L.history(schedule), f"{out_dir}/history")
    tables["final_status"] = _save(
        L.final_status_from_schedule(schedule, series_grab_bound=bound), f"{out_dir}/final_status"
    )
    tables["activity"] = _save(L.activity_from_schedule(schedule, series_grab_bound=bound), f"{out_dir}/activity")
    return tables


def booking_summary(final: DataFrame, activity: DataFrame) -> DataFrame:
    """One row per slot of the final status with its numbers of bookings and
    cancellations (0 when none)."""
    counts = activity.groupBy(*SLOT).agg(
        F.count_if(F.col("action") == BOOK).alias("books"),
        F.count_if(F.col("action") == CANCEL).alias("cancels"),
    )
    return final.join(counts, SLOT, "left").select(
        *SLOT, "last_grab", "final_status",
        F.coalesce("books", F.lit(0)).alias("books"),
        F.coalesce("cancels", F.lit(0)).alias("cancels"),
    )


def booking_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole booking job: writes the schedule, quarantine, history, final
    status and activity tables, then one summary row per past slot."""
    out = new_work_dir(spark, "booking-history")
    t = booking_history(spark, raw_snapshots(spark, data_dir), out)
    return _save(booking_summary(t["final_status"], t["activity"]), f"{out}/summary")


def posting_horizon_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole posting job: writes first appearance, open window and wave
    tables, then per series the waves its center joined and its horizon."""
    out = new_work_dir(spark, "posting-horizon")
    schedule = P.prepare_schedule(raw_snapshots(spark, data_dir))
    first = _save(Po.first_appearance(schedule), f"{out}/first_appearance")
    windows = _save(Po.open_window(first), f"{out}/open_window")
    waves = _save(Po.posting_waves(first), f"{out}/waves")
    cohorts = Po.wave_centers(first, waves)
    horizons = Po.wave_open_window(windows, waves)
    return _save(Po.series_cohorts(schedule, cohorts, horizons), f"{out}/report")


def center_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the center rows into a registry twice (the rerun must change
    nothing) and returns the registry."""
    registry_dir = new_work_dir(spark, "center-registry")
    centers = table(spark, data_dir, "centers")
    R.upsert_registry(spark, registry_dir, centers)
    return R.upsert_registry(spark, registry_dir, centers)


def load_center_versions(spark: SparkSession, centers: DataFrame, table_dir: str) -> DataFrame:
    """Add the centers of some runs to the version table in ``table_dir``.

    The rows of all runs loaded so far are kept beside it, each once, so late runs
    find their place. A load without new rows leaves the table as it is.
    """
    columns = ["center_id", "grab_time", *Su.DETAILS]
    rows, current = centers.select(*columns).distinct(), latest_version(table_dir)
    if current is not None:
        known = spark.read.parquet(f"{current}/runs")
        rows = rows.exceptAll(known)
        if rows.isEmpty():
            return spark.read.parquet(f"{current}/versions")
        rows = known.unionByName(rows).distinct()
    target = next_version_dir(table_dir)
    versions = _save(Su.center_versions(_save(rows, f"{target}/runs")), f"{target}/versions")
    put_text(f"{target}/_SUCCESS", "")
    return versions


def center_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every center's details over time, one row per version, from a table that
    the same runs may be loaded into again."""
    return load_center_versions(spark, table(spark, data_dir, "centers"), new_work_dir(spark, "center-versions"))


def write_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores every run of the snapshot table as run files; returns the rows
    written per run."""
    return W.write_run(spark, raw_snapshots(spark, data_dir), table(spark, data_dir, "centers"), new_work_dir(spark, "runs"))


def write_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the snapshot table as a new master version; returns it."""
    master_dir = new_work_dir(spark, "master")
    return W.write_master(spark, raw_snapshots(spark, data_dir), master_dir)[1]


def invalid_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the quarantine table: raw rows the schedule rejects, with the
    first failing check; returns it."""
    return _save(P.invalid_rows(raw_snapshots(spark, data_dir)), f"{new_work_dir(spark, 'quarantine')}/invalid_rows")


def extract_pages(pages: DataFrame, extract: Callable[..., DataFrame], out_dir: str) -> tuple[DataFrame, DataFrame]:
    """What ``extract`` (of ``sources.pages``) finds on the pages, and one row
    (page_id, grab, error) per page it cannot use: two stored tables from one
    parse, under ``failed=0`` and ``failed=1`` of ``out_dir``."""
    parsed = extract(pages, with_errors=True).withColumn("failed", F.col("error").isNotNull().cast("int"))
    parsed.write.partitionBy("failed").parquet(out_dir)
    stored = pages.sparkSession.read.schema(parsed.schema).parquet(out_dir)
    return stored.filter("failed = 0").drop("error", "failed"), stored.filter("failed = 1").select("page_id", "grab", "error")


def _extracted(spark: SparkSession, data_dir: str, extract: Callable[..., DataFrame]) -> DataFrame:
    out = new_work_dir(spark, extract.__name__.replace("_", "-"))
    return extract_pages(table(spark, data_dir, "portal_pages"), extract, out)[0]


def extract_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centers listed on the stored listing pages; also writes the page-error table."""
    return _extracted(spark, data_dir, PG.extract_centers)


def extract_test_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test types and slot-page links on the stored center pages; also writes the page-error table."""
    return _extracted(spark, data_dir, PG.extract_test_types)


def extract_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free times listed on the stored slot pages; also writes the page-error table."""
    return _extracted(spark, data_dir, PG.extract_slots)


def assemble_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw snapshot rows rebuilt from the stored pages."""
    return PG.assemble_snapshot(table(spark, data_dir, "portal_pages"))


def pages_to_snapshot_files(
    spark: SparkSession, pages: DataFrame, out_dir: str, runs_dir: str | None = None
) -> DataFrame:
    """Stored pages to per-run snapshot and center files under ``runs_dir``
    (default ``out_dir/runs``; runs already there are refused) and an error
    table of pages that could not be parsed; returns the snapshot rows. Each
    page is parsed once; everything after parsing reads the parsed tables."""
    (centers, bad_listings), (tiles, bad_centers), (slots, bad_slots) = (
        extract_pages(pages, extract, f"{out_dir}/{extract.__name__}") for extract in (PG.extract_centers, PG.extract_test_types, PG.extract_slots)
    )
    _save(bad_listings.unionByName(bad_centers).unionByName(bad_slots), f"{out_dir}/page_errors")
    snapshot = _save(PG.assemble_parsed(centers, tiles, slots), f"{out_dir}/snapshot")
    stamp = F.concat(F.translate("grab_time", " :", "--"), F.lit("-00"))
    run_file = F.concat(F.lit("RUN-"), stamp, F.lit("/appointments-"), stamp, F.lit(".csv"))
    listed = centers.select(
        minute_text("grab").alias("grab_time"), "age_group",
        F.col("id").alias("center_id"), "name", "web", "latitude", "longitude", "address", "appointments_url",
    ).distinct()
    # A run whose centers had no free time has a centers file too.
    runs_dir = runs_dir or f"{out_dir}/runs"
    W.write_run(spark, snapshot.withColumn("run_file", run_file), listed.withColumn("run_file", run_file), runs_dir)
    return snapshot


def pages_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole collection job from stored pages to run files."""
    out = new_work_dir(spark, "pages-to-snapshot")
    return pages_to_snapshot_files(spark, table(spark, data_dir, "portal_pages"), out)
