"""Hot key detection and salted joins for skewed data, such as bookings under a travel agency's passport.

Adaptive query execution (AQE) splits a hot key only when both sides of a join read directly from a shuffle. It
cannot when the other side is an aggregate or a window on the same key, so ``salted_join`` handles that case.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import get_shuffle_partitions

# The minimum share of rows that makes a key hot, and the minimum number of salt buckets per hot key.
HOT_KEY_MIN_SHARE = 0.005
MIN_PIECES = 200

# A sketch that tracks n values has a count error of at most 3.5/n of all rows, so this keeps the error below a
# fifth of the requested share. The maximum is Spark's limit on sketch size.
_TRACKED_PER_FREQUENT_VALUE = 20
_MAX_TRACKED = 1_000_000
# Per-partition sketches are first merged into this many groups, so that no single task receives them all.
_MERGE_GROUPS = 256


def estimate_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return values estimated to occur in at least ``min_share`` of rows, with ``estimated_rows`` and ``all_rows``.

    Scans the input once and shuffles only sketches. The result has at most about ``1 / min_share`` rows.
    """
    if not _TRACKED_PER_FREQUENT_VALUE / _MAX_TRACKED <= min_share <= 1:
        raise ValueError(
            f"a sketch resolves shares from {_TRACKED_PER_FREQUENT_VALUE / _MAX_TRACKED} to 1"
        )
    sketch_size = round(_TRACKED_PER_FREQUENT_VALUE / min_share)
    return (
        df.select(column, F.pmod(F.spark_partition_id(), _MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate({column}, {sketch_size}) AS sketch"),
            F.count("*").alias("all_rows"),
        )
        # approx_top_k_combine fails on empty input unless the aggregation is grouped.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
            F.sum("all_rows").alias("all_rows"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {sketch_size})) AS ({column}, estimated_rows)",
            "all_rows",
        )
        .filter(F.col("estimated_rows") >= F.col("all_rows") * min_share)
    )


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Collect keys with at least ``HOT_KEY_MIN_SHARE`` of the rows: at most about 200, regardless of data size."""
    return [
        row[key]
        for row in estimate_frequent_values(df, key, HOT_KEY_MIN_SHARE).collect()
    ]


def salted_join(
    df: DataFrame,
    parent_df: DataFrame,
    join_key: str,
    hot_keys: Collection,
    spread_by: str,
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join rows to their parents (``how`` is inner or left), salting ``hot_keys`` across all partitions.

    Only parent rows with hot keys are replicated. The salt is a hash of ``spread_by`` rather than a random number,
    so a retried task sends its rows to the same partitions. Both sides are reshuffled, which also lets AQE split
    skewed keys that are not in ``hot_keys``.
    """
    num_buckets = F.when(
        F.col(join_key).isin(list(hot_keys)),
        max(MIN_PIECES, get_shuffle_partitions(df.sparkSession)),
    ).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(spread_by), num_buckets))
    replicated_df = parent_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    ).withColumnRenamed(join_key, "_parent")
    key_condition = F.expr(f"{join_key} = _parent AND _salt = _copy")
    joined_df = salted_df.join(
        replicated_df,
        key_condition if condition is None else key_condition & condition,
        how,
    )
    return joined_df.drop("_salt", "_copy", "_parent")
