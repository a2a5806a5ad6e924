"""Line-level data quality checks on the feed. Each check scans the feed once for all twelve tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.keys import case_by_table, format_encoded_key, encode_key
from skyledger.functions.measures import ratio
from skyledger.model import OPERATIONAL, Table
from skyledger.operators.constraints import explode_faults
from skyledger.operators.parse import RULE_FAULTS, TYPE_FAULTS, has_fault, is_valid
from skyledger.sources.feed import parse_feed


def _find_faults(feed_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    return explode_faults(parse_feed(feed_df, *OPERATIONAL.values())).filter(
        F.col("rule_kind").isin(*kinds)
    )


def find_type_faults(feed_df: DataFrame) -> DataFrame:
    """Find malformed lines, and fields that are too long or cannot be parsed as their type."""
    faults_df = _find_faults(feed_df, TYPE_FAULTS)
    return faults_df.selectExpr(
        "line_id", "table_name", "rule_name AS column_name", "rule_kind AS problem"
    )


def find_missing_values(feed_df: DataFrame) -> DataFrame:
    """Find empty fields in required columns, even if the column has a default."""
    return _find_faults(feed_df, ["not_null"]).selectExpr(
        "line_id", "table_name", "rule_name AS column_name"
    )


def find_row_rule_violations(feed_df: DataFrame) -> DataFrame:
    """Find lines that violate a range, allowed-values or cross-column rule."""
    return _find_faults(feed_df, RULE_FAULTS).select(
        "line_id", "table_name", "rule_kind", "rule_name"
    )


def build_file_scorecard(feed_df: DataFrame) -> DataFrame:
    """Count lines per delivery and table, in total and by fault kind. A line can count towards multiple kinds."""
    return (
        parse_feed(feed_df, *OPERATIONAL.values())
        .groupBy("delivery_date", "table_name")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(has_fault("malformed")).alias("malformed"),
            F.count_if(has_fault("too_long", "bad_value")).alias("with_unfit_field"),
            F.count_if(has_fault("not_null")).alias("with_missing_value"),
            F.count_if(has_fault(*RULE_FAULTS)).alias("with_broken_rule"),
            ratio(F.count_if(is_valid()), F.count("*")).alias("valid_share"),
        )
    )


def _normalized_row_sql(table: Table) -> str:
    """Build SQL that normalizes a typed row to a string array, so source formatting does not affect equality."""
    values = (
        f"unix_micros({field.name})" if field.kind == "timestamp" else field.name
        for field in table.delivered_fields
    )
    return f"array({', '.join(f'string({value})' for value in values)})"


def find_duplicate_primary_keys(feed_df: DataFrame) -> DataFrame:
    """Find keys with multiple valid lines in a file. ``distinct_rows`` is 1 for exact duplicates, >1 for conflicts."""
    row_key_sql = case_by_table(
        {name: encode_key(table.key) for name, table in OPERATIONAL.items()}
    )
    content_sql = case_by_table(
        {name: _normalized_row_sql(table) for name, table in OPERATIONAL.items()}
    )
    return (
        parse_feed(feed_df, *OPERATIONAL.values())
        .filter(is_valid())
        .selectExpr(
            "line_id",
            "delivery_date",
            "table_name",
            f"{row_key_sql} AS row_key",
            f"{content_sql} AS content",
        )
        .groupBy("delivery_date", "table_name", "row_key")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("content").alias("distinct_rows"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter("line_count > 1")
        .withColumn("row_key", format_encoded_key("row_key"))
    )
