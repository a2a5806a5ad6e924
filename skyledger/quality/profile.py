"""Exact column profiling to detect nulls, unexpected ranges and hot keys before a load."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import format_utc_timestamp
from skyledger.model import OPERATIONAL, Field, Table, Tables
from skyledger.operators.merge import union_all
from skyledger.reports.control_totals import row_counts
from skyledger.session import get_shuffle_partitions, with_settings
from skyledger.sources.scratch import create_scratch_folder
from skyledger.sources.tables import create_literal_df

# Value counts take many times the compressed input size in memory, so the target task size is much smaller than usual.
TASK_BYTES = 8 << 20
# Approximate shuffle size of one unique value.
_BYTES_PER_VALUE = 12

# SQL templates per non-text type: (encode as an order-preserving integer, format that integer as a string).
_NUMERIC_ENCODINGS = {
    "smallint": ("{}", "string({})"),
    "boolean": ("int({})", "string({} = 1)"),
    "decimal": ("{} * 100", "string(CAST({} AS decimal(20,0)) * 0.01)"),
    "date": ("unix_date({})", "string(date_from_unix_date(int({})))"),
    "timestamp": (
        "unix_micros({})",
        f"left({format_utc_timestamp('{0}')}, 19) || '.' || lpad(pmod({{0}}, 1000000), 6, '0')",
    ),
}


def _encode_cell_sql(column_index: int, field: Field) -> str:
    text_sql, number_sql = (
        (field.name, "0")
        if field.is_text
        else ("''", _NUMERIC_ENCODINGS[field.kind][0].format(field.name))
    )
    return f"struct({column_index} AS column_no, bigint({number_sql}) AS number, {text_sql} AS text)"


def _format_value_sql(value_col: str) -> str:
    cases = " ".join(
        f"WHEN '{kind}' THEN {template.format(f'{value_col}.number')}"
        for kind, (_, template) in _NUMERIC_ENCODINGS.items()
    )
    return f"CASE kind {cases} ELSE {value_col}.text END"


def column_profiles(
    rows: Tables, tables: Iterable[Table] = OPERATIONAL.values()
) -> DataFrame:
    """Return each column's row, null and distinct counts, and its minimum, maximum and most frequent value.

    Each table is scanned once. Counts are partially aggregated before the shuffle, so hot keys cause no skew. Values
    keep their native sort order and are formatted as strings only at the end. Frequency ties go to the smallest value.
    """
    columns = [(table, field) for table in tables for field in table.fields]

    def unpivot_table(table: Table) -> DataFrame:
        cell_exprs = (
            _encode_cell_sql(index, field)
            for index, (field_table, field) in enumerate(columns)
            if field_table is table
        )
        return rows[table.name].selectExpr(f"inline(array({', '.join(cell_exprs)}))")

    value_counts = (
        union_all(map(unpivot_table, dict(columns)))
        .groupBy("column_no", "number", "text")
        .count()
    )
    value_counts = value_counts.withColumn(
        "value",
        F.expr("IF(number IS NULL OR text IS NULL, NULL, struct(number, text))"),
    )
    column_stats = value_counts.groupBy("column_no").agg(
        F.sum("count").alias("row_count"),
        F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
        F.count("value").alias("distinct_count"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.expr("min(IF(value IS NULL, NULL, struct(-count AS rarity, value))) AS top"),
    )
    metadata_rows = [
        (index, table.name, field.name, field.kind)
        for index, (table, field) in enumerate(columns)
    ]
    schema = "column_no int, table_name string, column_name string, kind string"
    column_metadata = create_literal_df(
        value_counts.sparkSession, metadata_rows, schema
    )
    return column_metadata.join(column_stats, "column_no", "left").selectExpr(
        "table_name",
        "column_name",
        *(
            f"zeroifnull({name}) AS {name}"
            for name in ("row_count", "null_count", "distinct_count")
        ),
        f"{_format_value_sql('least')} AS min_value",
        f"{_format_value_sql('greatest')} AS max_value",
        f"{_format_value_sql('top.value')} AS top_value",
        "zeroifnull(-top.rarity) AS top_count",
    )


def profile_with_bounded_tasks(
    spark: SparkSession,
    read_tables: Callable[[SparkSession], Tables],
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Run ``column_profiles`` on the operational tables, scaling the partition count to keep task size bounded.

    Input splits depend on the config of the session that reads the files, so the tables are read here.
    """
    table_counts = row_counts(read_tables(spark), OPERATIONAL).collect()
    total_values = sum(
        row_count * len(OPERATIONAL[name].fields) for name, row_count in table_counts
    )
    num_partitions = max(
        get_shuffle_partitions(spark), total_values * _BYTES_PER_VALUE // task_bytes
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": str(task_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(task_bytes // 8),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": None,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    profiles = column_profiles(read_tables(with_settings(spark, settings)))
    path = f"{create_scratch_folder(spark, 'profile')}/rows"
    profiles.write.parquet(path)
    return spark.read.schema(profiles.schema).parquet(path)
