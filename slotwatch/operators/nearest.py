"""Nearest other place on a sphere, without comparing all places with each other.

Places are put into a grid of cubes around the unit sphere. Whoever has another
place within one cube's width finds the nearest in the cubes around its own; the
others go on with cubes eight times as wide. Places that reach a wide grid lie far
apart from all others, so each place is compared with few of them at any level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwatch.operators.waits import EARTH_RADIUS_KM, haversine_km
from slotwatch.plans.workspace import checkpoint_root

#: Widths of the cubes, as shares of the radius: about 600 m first, the whole sphere last.
WIDTHS = tuple(1e-4 * 8**k for k in range(6))
_PLACE = ("latitude", "longitude")


def _cube(width: float, shift: tuple[Column, ...] | None = None) -> list[Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    cell = [F.floor(a / width) for a in axes]
    return [(c + s).alias(n) for c, s, n in zip(cell, shift or (F.lit(0),) * 3, "xyz", strict=True)]


def nearest_other(places: DataFrame, group: str) -> DataFrame:
    """(id, group, other_id, distance_km): for each row (id, group, latitude,
    longitude) the nearest other id of its group, of equally near ones the
    smallest. Ids alone in their group have no row. Ids must be unique in a group.
    """
    checkpoint_root(places.sparkSession)
    key = [group, *_PLACE]
    spots = places.groupBy(*key).agg(F.min("id").alias("first"), F.count("*").alias("many")).checkpoint()
    # At a shared spot all are nearest to its smallest id, and that one to the next.
    shared = places.join(spots.where("many > 1"), key)
    second = shared.where("id != first").groupBy(*key).agg(F.min("id").alias("second"))
    found = [shared.join(second, key).select("id", group, F.when(F.col("id") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("other_id"), F.lit(0.0).alias("distance_km"))]

    steps = F.array(*(F.lit(k) for k in (-1, 0, 1)))
    left = spots.where("many = 1").select(*key, F.col("first").alias("id"))
    for width in WIDTHS:
        around = left.select("*", F.explode(steps).alias("i")).select("*", F.explode(steps).alias("j")).select("*", F.explode(steps).alias("k"))
        asking = around.select("id", *key, *_cube(width, (F.col("i"), F.col("j"), F.col("k"))))
        others = spots.select(group, F.col("first").alias("other_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), *_cube(width))
        distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
        met = asking.join(others, [group, *"xyz"]).where("id != other_id").withColumn("distance_km", distance)
        best = met.groupBy("id", group).agg(F.min(F.struct("distance_km", "other_id")).alias("best")).select("id", group, "best.other_id", "best.distance_km")
        if width != WIDTHS[-1]:
            best = best.where(F.col("distance_km") <= 0.999 * width * EARTH_RADIUS_KM)
        best = best.checkpoint()
        found.append(best)
        left = left.join(best, ["id", group], "leftanti").checkpoint()
        if left.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)
