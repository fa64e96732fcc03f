"""Joins against small lookup tables, broadcast only behind a size check.

The lookup tables of this package (grabs of each series, grab neighbours,
per-series aggregates) grow with series x runs, never with slots, so they are
normally tiny. They are still counted before being broadcast: a table over the
bound is joined by shuffle instead, salted when the big side is keyed by a
series that may hold a large share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a narrow lookup table that may still be broadcast (a few hundred MB
# at most for the narrow tables used here).
BROADCAST_MAX_ROWS = 4_000_000
# Salt fan-out used when a series-keyed lookup cannot be broadcast.
SALTS = 64


def fits(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (default
    ``BROADCAST_MAX_ROWS``)."""
    return df.count() <= (BROADCAST_MAX_ROWS if max_rows is None else max_rows)


def join_lookup(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int | None = None,
    size_rows: DataFrame | None = None,
    salt_by: str | None = None,
    salts: int = SALTS,
    known_rows: int | None = None,
) -> DataFrame:
    """Join ``big`` with a lookup table.

    ``size_rows`` is the table whose row count bounds the size of ``small``
    (defaults to ``small``). When it fits, ``small`` is broadcast and ``big``
    keeps its partitioning. Otherwise the join shuffles; with ``salt_by`` the
    big side is spread over ``salts`` sub-keys (hash of that column) and the
    small side is replicated once per salt, so one hot key cannot land in a
    single task. ``known_rows``, a proven upper bound on the table's rows,
    saves the counting job when it is within the bound.
    """
    on = list(on)
    max_rows = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    small_enough = known_rows is not None and known_rows <= max_rows
    if small_enough or fits(size_rows if size_rows is not None else small, max_rows):
        return big.join(F.broadcast(small), on, how)
    if salt_by is None:
        return big.join(small, on, how)
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_by)), F.lit(salts)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_big.join(salted_small, on + ["_salt"], how).drop("_salt")
