"""The schedule forms of history, final status and activity equal the
definitions computed over the dense history, on random small schedules."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from slotwatch.operators import lifecycle as L

BASE = datetime(2019, 1, 15, 8, 0)
SCHED = "id bigint, test string, age_group string, appointment timestamp_ntz, grab timestamp_ntz"

sightings = st.lists(
    st.tuples(
        st.integers(0, 1),  # series
        st.integers(0, 8),  # appointment, in half hours
        st.integers(0, 6),  # grab, in hours
    ),
    min_size=1,
    max_size=40,
)


def _frame(spark, rows):
    data = {
        (s, "T", BASE + timedelta(minutes=30 * a), BASE + timedelta(hours=g)) for s, a, g in rows
    }
    return spark.createDataFrame([(s, t, "adult", a, g) for s, t, a, g in data], SCHED)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=sightings, past_only=st.booleans(), since=st.booleans())
def test_schedule_forms_equal_dense(spark, rows, past_only, since):
    sched = _frame(spark, rows)
    dense = L.history_dense(sched, past_only=past_only, since_first_seen=since)
    fast = L.history(sched, past_only=past_only, since_first_seen=since)
    assert _rows(fast, L.HISTORY_COLUMNS) == _rows(dense, L.HISTORY_COLUMNS)
    repeated = sched.unionByName(sched.limit(7))
    assert _rows(L.history(repeated, past_only=past_only, since_first_seen=since), L.HISTORY_COLUMNS) == _rows(dense, L.HISTORY_COLUMNS)
    acts = L.activity_from_schedule(sched, past_only=past_only, since_first_seen=since)
    assert _rows(acts, L.ACTIVITY_COLUMNS) == _rows(L.activity(dense), L.ACTIVITY_COLUMNS)
    if not since:
        cols = ["id", "test", "appointment", "last_grab", "final_status"]
        assert _rows(L.final_status_from_schedule(sched, past_only=past_only), cols) == _rows(
            L.final_status(dense), cols
        )


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=sightings, past_only=st.booleans(), grain=st.sampled_from(["hour", "3hour", "day"]))
def test_buckets_from_bits_equal_the_window(spark, rows, past_only, grain):
    sched = _frame(spark, rows)
    cols = [*L.HISTORY_COLUMNS, "bucket", "bucket_booked"]
    dense = L.bucket_status(L.history_dense(sched, past_only=past_only), grain)
    assert _rows(L.bucket_status_from_schedule(sched, grain, past_only=past_only), cols) == _rows(dense, cols)


def test_more_runs_than_one_word_holds(spark):
    """Every ten minutes for two days: days span several words of 64 runs, and slot times cut into them."""
    rows = [
        (s, "T", "adult", BASE + timedelta(minutes=95 * a), BASE + timedelta(minutes=10 * g))
        for s in (1, 2) for a in range(30) for g in range(290) if (a * 7 + g // 3) % (3 + s) and (s == 1 or g % 90 < 70)
    ]
    sched = spark.createDataFrame(rows, SCHED)
    for since in (False, True):
        dense = L.history_dense(sched, since_first_seen=since)
        assert _rows(L.history(sched, since_first_seen=since), L.HISTORY_COLUMNS) == _rows(dense, L.HISTORY_COLUMNS)
    dense = L.history_dense(sched)
    for grain in ("hour", "day"):
        cols = [*L.HISTORY_COLUMNS, "bucket", "bucket_booked"]
        assert _rows(L.bucket_status_from_schedule(sched, grain), cols) == _rows(L.bucket_status(dense, grain), cols)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=sightings)
def test_actions_alternate_and_net_change_matches(spark, rows):
    sched = _frame(spark, rows)
    hist = L.history(sched, past_only=False)
    acts = L.activity_from_schedule(sched, past_only=False).collect()
    by_slot: dict = {}
    for a in sorted(acts, key=lambda r: (r.id, r.appointment, r.grab)):
        by_slot.setdefault((a.id, a.appointment), []).append(a.action)
    for seq in by_slot.values():
        assert all(x != y for x, y in zip(seq, seq[1:]))
    firsts, lasts = {}, {}
    for h in sorted(hist.collect(), key=lambda r: r.grab):
        key = (h.id, h.appointment)
        firsts.setdefault(key, h.status)
        lasts[key] = h.status
    for key, seq in by_slot.items():
        net = seq.count("cancel") - seq.count("book")
        change = (lasts[key] == "available") - (firsts[key] == "available")
        assert net == change
