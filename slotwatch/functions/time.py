"""Column expressions for the two time axes.

Instants are ``TIMESTAMP_NTZ`` values holding UTC. Local wall times are also
``TIMESTAMP_NTZ``, obtained with ``convert_timezone``; none of these expressions
reads the session time zone, and all of them stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms: wall or UTC time with minutes, optionally with seconds.
MINUTE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}\z"
MINUTE_OR_SECOND_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2})?\z"

# Clock shifts that a real zone can make; used to find repeated wall times.
_SHIFT_MINUTES = (30, 60, 120)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time_text(text: Column | str, with_seconds: bool = True) -> Column:
    """Parse ``yyyy-MM-dd HH:mm[:ss]`` text to ``TIMESTAMP_NTZ``; null when the
    text has another shape or names no real calendar time (``2019-02-30``)."""
    text = _col(text)
    pattern = MINUTE_OR_SECOND_PATTERN if with_seconds else MINUTE_PATTERN
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def minute_text(time: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm`` of a ``TIMESTAMP_NTZ``, in any session time zone."""
    return F.substring(_col(time).cast("timestamp_ntz").cast("string"), 1, 16)


def to_utc(wall: Column | str, tz: str) -> Column:
    """Wall time in ``tz`` to the UTC instant (NTZ in, NTZ out)."""
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), _col(wall))


def to_wall(utc: Column | str, tz: str) -> Column:
    """UTC instant to wall time in ``tz`` (NTZ in, NTZ out)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(utc))


def is_nonexistent(wall: Column | str, tz: str) -> Column:
    """True for a wall time inside a skipped hour: it does not survive the
    round trip through UTC."""
    wall = _col(wall)
    return to_wall(to_utc(wall, tz), tz) != wall


def is_ambiguous(wall: Column | str, tz: str) -> Column:
    """True for a wall time inside a repeated hour: another instant a clock
    shift away shows the same wall time."""
    wall = _col(wall)
    utc = to_utc(wall, tz)
    hits = []
    for minutes in _SHIFT_MINUTES:
        shift = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
        hits.append(to_wall(utc + shift, tz) == wall)
        hits.append(to_wall(utc - shift, tz) == wall)
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return out


def local_date(utc: Column | str, tz: str) -> Column:
    """Calendar date of an instant in ``tz``."""
    return F.to_date(to_wall(utc, tz))


def floor_hours(wall: Column | str, hours: int = 1) -> Column:
    """Start of the ``hours``-wide block of the day containing a wall time
    (blocks start at midnight), as a wall time."""
    wall = _col(wall)
    hour = F.hour(wall)
    if hours != 1:
        hour = hour - F.pmod(hour, F.lit(hours))
    return F.make_timestamp_ntz(
        F.year(wall), F.month(wall), F.dayofmonth(wall), hour, F.lit(0), F.lit(0)
    )


def midnight(wall: Column | str) -> Column:
    """Midnight of the wall time's day, as a wall time."""
    return F.to_date(_col(wall)).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (both NTZ)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end`` (both NTZ)."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end))
