"""Running totals over groups of any size.

A group is dealt into buckets by its ordering number, a hash spread evenly over
[0, 1). Bucket totals are summed first, over a table of at most ``MAX_BUCKETS``
rows a group; rows are then only ordered inside their bucket. One group may so
hold most rows without passing through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BUCKETS = 65536
BUCKET_ROWS = 200


def unit_hash(*columns: Column) -> Column:
    """A number in [0, 1) that depends on the given values alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def running_totals(
    rows: DataFrame, group: str, order: str, tie: str, amounts: dict[str, str], totals: dict[str, str]
) -> DataFrame:
    """Add, for each ``amounts`` column, the sum over the rows before this one.

    ``group`` must not be null. Rows are ordered by ``order`` (in [0, 1)), then
    ``tie``. ``amounts`` maps a column to its new running total and ``totals``
    a column to its new group total; the row count is the column ``_one``.
    """
    rows = rows.withColumn("_one", F.lit(1).cast("long"))
    counts = rows.groupBy(group).agg(
        F.least(F.lit(MAX_BUCKETS), F.greatest(F.lit(1), F.ceil(F.count("*") / BUCKET_ROWS))).alias("_buckets"),
        *(F.sum(c).alias(name) for c, name in totals.items()),
    )
    # Dealt by bucket, or a group's rows would all follow the group into one task.
    dealt = rows.join(counts, group).withColumn("_bucket", F.floor(F.col(order) * F.col("_buckets"))).repartition(group, "_bucket")
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(group, "_bucket")
        .agg(*(F.sum(c).alias(f"_{c}_sum") for c in amounts))
        .select(group, "_bucket", *(F.coalesce(F.sum(f"_{c}_sum").over(before), F.lit(0)).alias(f"_{c}_before") for c in amounts))
    )
    inside = Window.partitionBy(group, "_bucket").orderBy(order, tie).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.join(offsets, [group, "_bucket"])
        .withColumns({name: F.col(f"_{c}_before") + F.coalesce(F.sum(c).over(inside), F.lit(0)) for c, name in amounts.items()})
        .drop("_one", "_bucket", "_buckets", *(f"_{c}_before" for c in amounts))
    )
