"""Current registry of centers, merged from per-run center rows.

A registry row holds a center's latest listing (latest grab; on a tie the
greatest by name, address, web and booking URL, nulls lowest) and the first
and last time it was listed. That choice is a maximum over a total order, so
merging is associative and idempotent: merging the same rows again changes
nothing, and merging a later run only updates the centers it lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwatch.functions import time as T

REGISTRY_COLUMNS = [
    "center_id", "age_group", "name", "web", "latitude", "longitude",
    "address", "appointments_url", "first_seen", "last_seen",
]
_VALUES = ["age_group", "name", "web", "latitude", "longitude", "address", "appointments_url"]


def center_rows(centers: DataFrame) -> DataFrame:
    """Per-run center rows in registry form (each row seen once at its grab)."""
    seen = T.parse_time_text("grab_time", with_seconds=False)
    return centers.select("center_id", *_VALUES, seen.alias("first_seen"), seen.alias("last_seen"))


def merge_registry(registry: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Merge registry-form rows into a registry; either side may hold several
    rows per center."""
    both = rows if registry is None else registry.select(*REGISTRY_COLUMNS).unionByName(rows)
    order = F.struct("last_seen", "name", "address", "web", "appointments_url")
    merged = both.groupBy("center_id").agg(
        F.max_by(F.struct(*_VALUES), order).alias("_v"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return merged.select("center_id", *[f"_v.{c}" for c in _VALUES], "first_seen", "last_seen")


def upsert_registry(spark, registry_dir: str, centers: DataFrame) -> DataFrame:
    """Merge per-run center rows into the registry stored under
    ``registry_dir`` and publish the result as a new version; returns it read
    back. Versions are directories ``v=<n>``; the newest is current."""
    from slotwatch.sources.store import latest_version, next_version_dir

    current = latest_version(registry_dir)
    registry = spark.read.parquet(current) if current else None
    merged = merge_registry(registry, center_rows(centers))
    target = next_version_dir(registry_dir)
    merged.write.parquet(target)
    return spark.read.parquet(target)
