"""Ready-to-run queries over a folder of tables.

Each function takes a ``SparkSession`` and the folder that holds the Parquet
tables (``free_slots``, ``centers``, ``portal_pages``) and returns a lazy
``DataFrame``; nothing is collected. They compose the operators of
``slotwatch.operators`` with default parameters (zone ``Europe/London``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from slotwatch.keys import DEFAULT_TZ
from slotwatch.operators import lifecycle as L
from slotwatch.operators import model as M
from slotwatch.operators import occupancy as O
from slotwatch.operators import posting as Po
from slotwatch.operators import prepare as P
from slotwatch.operators import profile as Pr
from slotwatch.operators import spine as Sp
from slotwatch.operators import waits as Wt


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw snapshot table of the folder."""
    return table(spark, data_dir, "free_slots")


def schedule(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The prepared schedule, lazily (for queries that run as one job)."""
    return P.prepare_schedule(raw_snapshots(spark, data_dir), tz)


def bounded_schedule(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> tuple[DataFrame, int | None]:
    """The prepared schedule and a proven upper bound on its (series, grab)
    pairs, which lets lifecycle operators broadcast the per-series grab
    tables without a separate counting job."""
    return P.prepare_schedule_bounded(raw_snapshots(spark, data_dir), tz)


def sightings(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> P.Sightings:
    """Valid rows, not yet shuffled, for results that repeated rows cannot change."""
    return P.sightings(raw_snapshots(spark, data_dir), tz)


# ---------------------------------------------------------------- preparation


def prepare_schedule(spark: SparkSession, data_dir: str, counts: Observation | str = "invalid_rows") -> DataFrame:
    """Typed, deduplicated schedule of free slots per run.

    Running it also counts the rejected rows by reason, into ``counts`` or as
    the run's observed metrics ``invalid_rows``.
    """
    return P.prepare_schedule(raw_snapshots(spark, data_dir), counts=counts)


def past_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule rows not after the last run of the table."""
    return P.past_slots(schedule(spark, data_dir))


def slice_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hub's blood tests for one week of local appointment times."""
    return P.slice_series(
        schedule(spark, data_dir), id=19999, test="Blood Test",
        after="2019-03-20 00:00", before="2019-03-27 00:00",
    )


# ------------------------------------------------------------------ lifecycle


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every past slot at every run of its series."""
    seen = sightings(spark, data_dir)
    return L.history(seen.rows, runs=seen.runs)


def history_all_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of all slots, future ones included."""
    seen = sightings(spark, data_dir)
    return L.history(seen.rows, past_only=False, runs=seen.runs)


def history_since_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past-slot history starting at each slot's first sighting."""
    seen = sightings(spark, data_dir)
    return L.history(seen.rows, since_first_seen=True, runs=seen.runs)


def history_of_past_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """History computed after restricting the schedule to past slots."""
    seen = sightings(spark, data_dir)
    return L.history(P.past_slots(seen.rows), runs=seen.runs)


def final_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each past slot's last run before its time and its status then."""
    seen = sightings(spark, data_dir)
    return L.final_status_from_schedule(seen.rows, series_grab_bound=seen.series_grab_bound)


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booking and cancellation of past slots."""
    seen = sightings(spark, data_dir)
    return L.activity_from_schedule(seen.rows, series_grab_bound=seen.series_grab_bound)


def first_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each slot's earliest booking or cancellation."""
    return L.first_action(activity(spark, data_dir))


def _bucket_status(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    seen = sightings(spark, data_dir)
    return L.bucket_status_from_schedule(seen.rows, grain, runs=seen.runs)


def bucket_status_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with their local hour and whether the slot was booked at any run of that hour."""
    return _bucket_status(spark, data_dir, "hour")


def bucket_status_3hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with their local three-hour block and whether the slot was booked in it."""
    return _bucket_status(spark, data_dir, "3hour")


def bucket_status_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with their local day and whether the slot was booked at any run that day."""
    return _bucket_status(spark, data_dir, "day")


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past slots per series and final status."""
    return L.status_counts(final_status(spark, data_dir))


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and cancellations per series."""
    return L.activity_counts(activity(spark, data_dir))


def status_points_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: each past slot coded 0 (left available) or 1 (booked)."""
    return L.status_points_final(final_status(spark, data_dir))


def status_points_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: distinct appointment and run points per series and action."""
    return L.status_points_activity(activity(spark, data_dir))


# ------------------------------------------------------------------ occupancy


def occupancy_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked share of each series' past slots."""
    return O.occupancy_overall(final_status(spark, data_dir))


def past_slot_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry job: from the raw snapshot table to the booked share of each
    series' past slots."""
    return occupancy_overall(spark, data_dir)


def occupancy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked share of past slots per series and local appointment day."""
    return O.occupancy_daily(final_status(spark, data_dir))


def occupancy_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked share of past slots per series and local appointment hour."""
    return O.occupancy_hourly(final_status(spark, data_dir))


def occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past slot with the booked rates of its series, day and hour."""
    return O.occupancy(final_status(spark, data_dir))


# -------------------------------------------------------------------- posting


def first_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest run at which each slot was seen free."""
    return Po.first_appearance(sightings(spark, data_dir).rows)


def first_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest run listing any slot of a series, per UTC appointment date."""
    return Po.first_posting(sightings(spark, data_dir).rows)


def open_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days between first listing and the slot's day, per slot."""
    return Po.open_window(first_appearance(spark, data_dir))


def appearances_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a series' date was opened in one, two or more runs."""
    return Po.appearances_per_date(open_window(spark, data_dir))


def top_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most common first-appearance times."""
    return Po.top_appearances(first_appearance(spark, data_dir))


def posting_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two main posting waves (second and third most common first-appearance times)."""
    return Po.posting_waves(first_appearance(spark, data_dir))


def wave_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centers that posted in each wave."""
    first = first_appearance(spark, data_dir)
    return Po.wave_centers(first, Po.posting_waves(first))


def wave_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centers that posted in both waves."""
    return Po.wave_overlap(wave_centers(spark, data_dir))


def wave_dates_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointment dates opened in each wave, per series."""
    first = first_appearance(spark, data_dir)
    return Po.wave_dates(Po.open_window(first), Po.posting_waves(first), by="series")


def wave_dates_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointment dates opened in each wave, per center."""
    first = first_appearance(spark, data_dir)
    return Po.wave_dates(Po.open_window(first), Po.posting_waves(first), by="center")


def wave_open_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting horizon per series for wave 1, wave 2 and both."""
    first = first_appearance(spark, data_dir)
    return Po.wave_open_window(Po.open_window(first), Po.posting_waves(first))


def remaining_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centers that posted in neither wave."""
    sched = sightings(spark, data_dir).rows
    first = Po.first_appearance(sched)
    return Po.remaining_centers(sched, Po.wave_centers(first, Po.posting_waves(first)))


def remaining_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests and first-appearance times of the centers outside both waves."""
    sched = sightings(spark, data_dir).rows
    first = Po.first_appearance(sched)
    cohorts = Po.wave_centers(first, Po.posting_waves(first))
    return Po.remaining_profile(first, Po.remaining_centers(sched, cohorts))


def histogram_open_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of series horizons over both waves (0 to 160 days, 80 bins)."""
    horizons = wave_open_window(spark, data_dir).filter("scope = '1+2'")
    return Pr.histogram(horizons, "horizon", 0, 160, 80)


def approx_open_window_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of open windows per series."""
    return Wt.approx_open_window_quantiles(open_window(spark, data_dir))


# ------------------------------------------------------------------ profiling


def center_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct center, age group and test combinations."""
    return Pr.center_info(schedule(spark, data_dir))


def cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct counts of each schedule column."""
    return Pr.cardinalities(schedule(spark, data_dir))


def approx_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts of each schedule column."""
    return Pr.approx_cardinalities(schedule(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct age groups and tests."""
    return Pr.distinct_values(schedule(spark, data_dir))


def center_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age groups and tests of each center."""
    return Pr.center_sets(schedule(spark, data_dir))


def slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct appointments per series."""
    return Pr.slot_counts(sightings(spark, data_dir).rows)


def centers_by_test_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centers ranked by number of tests, fewest first."""
    return Pr.centers_by_test_types(sightings(spark, data_dir).rows)


def centers_by_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centers ranked by number of schedule rows, fewest first."""
    return Pr.centers_by_records(schedule(spark, data_dir))


def center_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centers ranked by tests, then rows."""
    return Pr.center_summary(schedule(spark, data_dir))


def center_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One descriptive row per center."""
    return Pr.center_profile(schedule(spark, data_dir))


def histogram_test_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of centers by number of tests (0.5 to 3.5, 9 bins)."""
    return Pr.histogram(centers_by_test_types(spark, data_dir), "n_tests", 0.5, 3.5, 9)


def histogram_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of centers by schedule rows (0 to 1,000,000, 80 bins)."""
    return Pr.histogram(centers_by_records(spark, data_dir), "records", 0, 1_000_000, 80)


def time_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and first, last and span of run and appointment times."""
    return Pr.time_extent(schedule(spark, data_dir))


def grab_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs 101 to 105 in time order."""
    return Pr.grab_times(sightings(spark, data_dir).rows, offset=100, n=5)


def snapshot_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct slot times and local days per series and run."""
    return Pr.snapshot_yield(sightings(spark, data_dir).rows)


def time_spine_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled half-day grid per series."""
    return Sp.time_spine(sightings(spark, data_dir).rows, "D")


def time_spine_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled three-hour grid per series."""
    return Sp.time_spine(sightings(spark, data_dir).rows, "H")


def time_spine_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled weekly grid per series: first date, Mondays, last date."""
    return Sp.time_spine(sightings(spark, data_dir).rows, "W")


# ------------------------------------------------------------ waits and more


def next_free_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wait from each run to the next free appointment of each series."""
    return Wt.next_free_wait(sightings(spark, data_dir).rows)


def center_wait_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centers by mean wait to the next free appointment, longest first."""
    return Wt.center_wait_ranking(next_free_wait(spark, data_dir))


def distance_booking_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation across centers of distance from a city point and booked share."""
    return Wt.distance_booking_correlation(final_status(spark, data_dir), table(spark, data_dir, "centers"))


def booking_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out slots with their booking label and the model's prediction."""
    seen = sightings(spark, data_dir)
    features = M.outcome_features(
        L.final_status_from_schedule(seen.rows, series_grab_bound=seen.series_grab_bound), Po.first_appearance(seen.rows),
        schedule(spark, data_dir), table(spark, data_dir, "centers"),
    )
    return M.booking_outcome_predictions(features)


def booking_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far ahead of their time past slots get booked, per series."""
    return Wt.booking_lead_time(activity(spark, data_dir))


def cancellation_rebooking(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often cancelled past slots are booked again, and how quickly."""
    return Wt.cancellation_rebooking(activity(spark, data_dir))
