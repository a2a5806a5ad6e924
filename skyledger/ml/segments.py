"""K-means passenger segmentation by ticket count, average price and booking lead time."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import lead_days, ratio
from skyledger.model import Tables
from skyledger.model.table import unconstrained_table
from skyledger.operators.sales import get_active_tickets
from skyledger.sources.scratch import materialize
from skyledger.sources.store import TableStore

SEGMENT_FEATURES = ("tickets", "mean_price", "mean_lead_days")

# Each centroid is stored both in the standardized feature space and in the original feature units.
SEGMENT_CENTRES = unconstrained_table(
    "segment_centres",
    segment="int",
    passengers="bigint",
    centre="array<double>",
    **dict.fromkeys(SEGMENT_FEATURES, "double"),
)


def build_passenger_features(tables: Tables) -> DataFrame:
    """Return one feature row per passenger in the passenger table who has an active ticket."""
    features_df = (
        get_active_tickets(tables)
        .groupBy(F.col("passenger_passport").alias("passport_number"))
        .agg(
            F.count("*").alias("tickets"),
            ratio(F.sum("price"), F.count("*")).alias("mean_price"),
            F.avg(lead_days()).alias("mean_lead_days"),
        )
    )
    return features_df.join(tables["passenger"], "passport_number", "left_semi")


def _assign_segments(features_df: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Cluster on ``point``: the features, log-transformed and standardized so that agencies do not dominate."""
    log_features = [F.log1p(name) for name in SEGMENT_FEATURES]
    stats = features_df.select(
        *(F.array(F.avg(value), F.stddev_pop(value)) for value in log_features)
    ).first()
    scaled_features = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(log_features, stats, strict=True)
    ]
    scaled_df = features_df.withColumn("point", F.array(scaled_features))
    if not any(stddev for _, stddev in stats):
        return scaled_df.withColumn("segment", F.lit(0))
    scaled_df = scaled_df.withColumn("features", array_to_vector(scaled_df.point))
    return (
        KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=1e-2, predictionCol="segment"
        )
        .fit(scaled_df)
        .transform(scaled_df)
    )


def segment_passengers(
    tables: Tables, store: TableStore, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Assign each passenger a k-means ``segment`` and publish the segment centroids and sizes."""
    segmented_df = _assign_segments(
        materialize(build_passenger_features(tables)), num_segments, seed
    )
    centroids_df = segmented_df.groupBy("segment").agg(
        F.count("*").alias("passengers"),
        F.array(
            *(F.avg(segmented_df.point[axis]) for axis in range(len(SEGMENT_FEATURES)))
        ).alias("centre"),
        *(F.expm1(F.avg(F.log1p(name))).alias(name) for name in SEGMENT_FEATURES),
    )
    draft = store.draft()
    draft.replace(SEGMENT_CENTRES, centroids_df)
    draft.publish(job="segments")
    return segmented_df.select("passport_number", *SEGMENT_FEATURES, "segment")
