"""Spark session configuration and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16

# These settings only affect performance and cleanup; results do not depend on them.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every load runs the same several hundred stages, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression takes longer than planning most loads.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "skyledger") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The deployment sets the master and shuffle partition count."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def with_settings(
    spark: SparkSession, settings: Mapping[str, str | None]
) -> SparkSession:
    """Clone the session with config overrides, where None unsets a key. Jobs in other threads are not affected."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        if value is None:
            cloned_session.conf.unset(key)
        else:
            cloned_session.conf.set(key, value)
    return cloned_session


def rebind_with_settings(
    df: DataFrame, settings: Mapping[str, str | None]
) -> DataFrame:
    """Rebind ``df`` to a cloned session with the given config overrides.

    A union runs in the session of its left side, so ``df`` is unioned onto an empty DataFrame from the clone.
    """
    empty_df = (
        with_settings(df.sparkSession, settings).range(0).filter("false").drop("id")
    )
    return empty_df.unionByName(df, allowMissingColumns=True)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution (AQE) coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one job per item concurrently, so that small tables do not queue behind large ones.

    The jobs inherit the caller's job group and tags, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run the jobs concurrently and return their results in argument order."""
    return map_concurrently(spark, lambda job: job(), jobs)
