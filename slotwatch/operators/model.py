"""Predicting whether a slot ends up booked.

Features per past slot: center, test and age group (one-hot), lead time in
hours from first sighting to the slot, local hour and weekday of the slot,
and the center's distance from a city point when its coordinates are known.
The label is the final status. Training and scoring are Spark ML pipelines,
so fitting is distributed (tree aggregation of gradients).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwatch.functions import time as T
from slotwatch.keys import BOOKED, DEFAULT_TZ, SLOT
from slotwatch.operators.waits import haversine_km, latest_coordinates
from slotwatch.plans.workspace import checkpoint_root

CATEGORICAL = ["id_text", "test", "age_group"]
NUMERIC = ["lead_hours", "local_hour", "weekday", "distance_km", "has_location"]


def outcome_features(
    final: DataFrame,
    first: DataFrame,
    schedule: DataFrame,
    centers: DataFrame,
    tz: str = DEFAULT_TZ,
    lat: float = 52.4081,
    lon: float = -1.5106,
) -> DataFrame:
    """One row per final-status slot with its features and ``label`` (1.0
    when booked)."""
    age = schedule.groupBy("id").agg(F.max("age_group").alias("age_group"))
    coords = latest_coordinates(centers)
    wall = T.to_wall("appointment", tz)
    dist = haversine_km(F.lit(lat), F.lit(lon), F.col("latitude"), F.col("longitude"))
    return (
        final.join(first, SLOT, "left")
        .join(age, "id", "left")
        .join(coords, "id", "left")
        .select(
            *SLOT,
            F.col("id").cast("string").alias("id_text"),
            F.coalesce(F.col("age_group"), F.lit("unknown")).alias("age_group"),
            (T.seconds_between("first_appearance", "appointment") / 3600.0).alias("lead_hours"),
            F.hour(wall).cast("double").alias("local_hour"),
            F.dayofweek(wall).cast("double").alias("weekday"),
            F.coalesce(dist, F.lit(0.0)).alias("distance_km"),
            F.when(dist.isNotNull(), 1.0).otherwise(0.0).alias("has_location"),
            F.when(F.col("final_status") == BOOKED, 1.0).otherwise(0.0).alias("label"),
        )
    )


def outcome_pipeline(reg: float = 0.01) -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL],
        outputCols=[f"{c}_oh" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features"
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def split_by_slot(features: DataFrame, test_share: float = 0.25, seed: int = 7):
    """Deterministic train/test split by a hash of the slot key."""
    h = F.pmod(F.xxhash64(*SLOT, F.lit(seed)), F.lit(10_000)) / 10_000.0
    return features.filter(h >= test_share), features.filter(h < test_share)


def booking_outcome_predictions(features: DataFrame, test_share: float = 0.25) -> DataFrame:
    """Fit on the training slots and score the held-out ones: each held-out
    slot with its label, predicted class and predicted booking probability.
    With no training rows or a single class, the majority class is
    predicted. Fitting reads the features many times, so they are stored first."""
    checkpoint_root(features.sparkSession)
    train, test = split_by_slot(features.checkpoint(), test_share)
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("p")).first()
    cols = [*SLOT, "label"]
    if stats["n"] == 0 or stats["p"] in (0.0, 1.0):
        p = float(stats["p"] or 0.0)
        return test.select(
            *cols, F.lit(1.0 if p >= 0.5 else 0.0).alias("prediction"), F.lit(p).alias("probability_booked")
        )
    model = outcome_pipeline().fit(train)
    scored = model.transform(test)
    from pyspark.ml.functions import vector_to_array

    return scored.select(
        *cols, "prediction", vector_to_array("probability")[1].alias("probability_booked")
    )
