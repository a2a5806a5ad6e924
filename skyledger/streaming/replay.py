"""Replay a stored table through a streaming job to backfill the job's tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.sources import filesystem
from skyledger.sources.scratch import create_scratch_folder

NUM_BATCHES = 3


def batch_by_hash(column: str, num_batches: int = NUM_BATCHES) -> Column:
    """Assign rows to evenly sized batches by hashing ``column``, in no particular order."""
    return F.pmod(F.xxhash64(column), num_batches)


def batch_by_delivery_date(feed: DataFrame, num_batches: int = NUM_BATCHES) -> Column:
    """Assign rows to batches covering equal ranges of delivery dates, oldest first."""
    epoch_day = F.unix_date("delivery_date")
    min_day, max_day = feed.select(
        F.zeroifnull(F.min(epoch_day)), F.zeroifnull(F.max(epoch_day))
    ).first()
    return F.floor((epoch_day - min_day) * num_batches / (max_day - min_day + 1))


def replay(
    df: DataFrame, batch_index: Column, job: Callable[[DataFrame], DataStreamWriter]
) -> None:
    """Replay ``df`` through a streaming job as a file source, one batch at a time in ``batch_index`` order.

    The job stops after each batch and resumes from its checkpoint, like a scheduled streaming job.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_folder(spark, "replay")
    staging_dir = f"{scratch_dir}/waiting"
    input_dir = f"{scratch_dir}/arrived"
    df.withColumn("batch", F.format_string("%06d", batch_index)).write.partitionBy(
        "batch"
    ).parquet(staging_dir)
    filesystem.make_folder(spark, input_dir)
    stream = spark.readStream.schema(df.schema).parquet(
        input_dir, recursiveFileLookup=True
    )
    for batch_dir in filesystem.list_names(spark, staging_dir):
        filesystem.move(spark, f"{staging_dir}/{batch_dir}", f"{input_dir}/{batch_dir}")
        job(stream).trigger(availableNow=True).start().awaitTermination()
