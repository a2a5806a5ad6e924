"""Read and parse the feed: a table of raw CSV lines, each with its delivery date and target table."""

from collections.abc import Mapping
from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import utc_midnight
from skyledger.model import OPERATIONAL, Table, Tables
from skyledger.model.table import LOAD_TIME
from skyledger.operators.merge import latest, upsert
from skyledger.operators.parse import is_valid, parse_lines
from skyledger.sources.csv_files import Delivery
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import LazyTables, stored_path

FEED_SCHEMA = "line_id bigint, delivery_date date, table_name string, raw_line string"
LINE_ORDER = ("delivery_date", "line_id")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(stored_path(data_dir, "feed_line"))


def list_feed_deliveries(spark: SparkSession, data_dir: str) -> list[Delivery]:
    """Return one delivery per feed date, to be loaded with ``read_feed_lines`` without landing files first."""
    lines = read_feed(spark, data_dir).filter(F.col("table_name").isin(*OPERATIONAL))
    dates = lines.groupBy("delivery_date").agg(F.collect_set("table_name"))
    path = stored_path(data_dir, "feed_line")
    return [
        Delivery(datetime.combine(day, time(), UTC), dict.fromkeys(names, path))
        for day, names in dates.collect()
    ]


def read_feed_lines(
    spark: SparkSession, table: Table, deliveries: Mapping[int, Delivery]
) -> DataFrame:
    """Read a table's feed lines, preserving ``line_id``. This is the ``Reader`` for ``list_feed_deliveries``."""
    (path,) = {
        d.files[table.name] for d in deliveries.values() if table.name in d.files
    }
    lines = (
        spark.read.schema(FEED_SCHEMA)
        .parquet(path)
        .filter(F.col("table_name") == table.name)
    )
    origins = (
        F.when(lines.delivery_date == d.load_time.date(), d.stamp(number))
        for number, d in deliveries.items()
    )
    tagged_lines = lines.withColumn("_origin", F.coalesce(*origins)).filter(
        "_origin IS NOT NULL"
    )
    return tagged_lines.select(
        "_origin.*",
        "table_name",
        F.lit(path).alias("source_file"),
        "raw_line",
        "line_id",
    )


def parse_feed(feed: DataFrame, *tables: Table) -> DataFrame:
    """Parse the given tables' lines into typed fields and ``faults`` in a single scan. Supports streaming input."""
    lines = feed.filter(feed.table_name.isin([table.name for table in tables]))
    return parse_lines(
        lines.withColumn(LOAD_TIME, utc_midnight("delivery_date")), *tables
    )


def get_valid_lines(feed: DataFrame, table: Table) -> DataFrame:
    return (
        parse_feed(feed, table).filter(is_valid()).select(*LINE_ORDER, *table.columns)
    )


def get_latest_valid_lines(feed: DataFrame, table: Table) -> DataFrame:
    """Return the latest valid line per key, taking defaulted columns from the earliest one."""
    return latest(
        get_valid_lines(feed, table), table.key, LINE_ORDER, table.kept_columns
    ).select(table.columns)


def merge_feed_into_tables(tables: Tables, feed: DataFrame) -> Tables:
    """Return the stored tables with the latest valid feed line per key upserted.

    Each table's deduplicated lines are materialized on first access, so they are parsed only once.
    The stored tables are not copied.
    """

    def merge_table(name: str) -> DataFrame:
        table = OPERATIONAL[name]
        return upsert(
            tables[name],
            materialize(get_latest_valid_lines(feed, table)),
            table.key,
            table.kept_columns,
        )

    return LazyTables(OPERATIONAL, merge_table)
