"""A mergeable relative-error quantile sketch (DDSketch; Masson, Rim and Lee, 2019), stored as DataFrame rows.

A sketch counts non-negative values in geometrically growing buckets, so a group has at most a few thousand rows.
Merging sums the counts, so the result is independent of partitioning and task retries, and sketches from earlier
crawls can be stored and merged with new ones.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Smaller values, including zero, are clamped into a single bucket.
MIN_INDEXABLE_VALUE = 1e-9


def build_sketches(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return the ``count`` of non-null values per group and ``bucket``."""
    bucket = F.ceil(
        F.ln(F.greatest(value_column, F.lit(MIN_INDEXABLE_VALUE)))
        / math.log(BUCKET_GROWTH_FACTOR)
    )
    return (
        df.filter(F.isnotnull(value_column))
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``size`` and an approximate nearest-rank quantile column per name in ``probabilities``."""
    group_window = Window.partitionBy(*keys)
    ranked = merge_sketches(sketches, keys).withColumns(
        {
            "reached": F.sum("count").over(group_window.orderBy("bucket")),
            "size": F.sum("count").over(group_window),
        }
    )
    estimate = (
        2 * F.pow(F.lit(BUCKET_GROWTH_FACTOR), "bucket") / (BUCKET_GROWTH_FACTOR + 1)
    )
    return ranked.groupBy(*keys, "size").agg(
        *(
            F.min(F.when(ranked.reached >= ranked["size"] * p, estimate)).alias(name)
            for name, p in probabilities.items()
        )
    )
