"""Uniqueness and referential integrity checks for the operational layer."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.keys import format_encoded_key, encode_key, format_key
from skyledger.model import OPERATIONAL, Tables
from skyledger.operators.constraints import find_foreign_key_violations
from skyledger.operators.merge import union_all, filter_new_rows
from skyledger.session import map_concurrently
from skyledger.sources.feed import LINE_ORDER, get_valid_lines
from skyledger.sources.scratch import materialize

# Tables that grow with sales volume. Their rows can arrive out of order.
TRANSACTION_TABLES = ("flight", "passenger", "booking", "ticket", "ticket_service")


def shared_unique_values(tables: Tables) -> DataFrame:
    """Return rows that violate a unique name, e-mail or airport pair, with the row count per value in ``holders``."""
    group_columns = ["unique_value", "table_name"]
    values_df = union_all(
        tables[name].select(
            F.lit(name).alias("table_name"),
            format_key(table.key).alias("row_key"),
            F.expr(encode_key(table.unique)).alias("unique_value"),
        )
        for name, table in OPERATIONAL.items()
        if table.unique
    )
    # Materialize the duplicates so Spark knows their size: it broadcasts them if small and splits hot keys otherwise.
    duplicates_df = materialize(
        values_df.groupBy(group_columns)
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    violations_df = values_df.join(duplicates_df, group_columns).withColumn(
        "unique_value", format_encoded_key("unique_value")
    )
    return violations_df.select("table_name", "row_key", "unique_value", "holders")


def orphans(tables: Tables) -> DataFrame:
    """Return every row whose direct parent is missing, across all fifteen foreign keys."""
    violations_df = union_all(
        find_foreign_key_violations(
            tables[name], table, foreign_key, tables[foreign_key.parent]
        )
        for name, table in OPERATIONAL.items()
        for foreign_key in table.foreign_keys
    )
    return violations_df.selectExpr(
        "table_name", "rule_name AS column_name", "row_key", "detail AS missing_value"
    )


def summarize_parent_arrivals(
    stored_tables: Tables, feed_df: DataFrame, stored_as_of: date
) -> DataFrame:
    """Count child rows whose parent arrived on time, late or never, per foreign key and arrival date.

    A row's arrival date is when its key first appears, and its foreign keys are taken from that first version.
    """

    def get_first_versions(name: str) -> DataFrame:
        table = OPERATIONAL[name]
        non_key_columns = [
            column for column in table.columns if column not in table.key
        ]
        first_version = F.min_by(
            F.struct(*non_key_columns, "delivery_date"), F.struct(*LINE_ORDER)
        ).alias("first")
        delivered_df = (
            get_valid_lines(feed_df, table)
            .groupBy(*table.key)
            .agg(first_version)
            .select(*table.key, "first.*")
        )
        new_df = materialize(
            filter_new_rows(
                delivered_df, stored_tables[name], table.key
            ).withColumnRenamed("delivery_date", "arrival_date")
        )
        return (
            stored_tables[name]
            .withColumn("arrival_date", F.lit(stored_as_of))
            .unionByName(new_df)
        )

    first_version_dfs = map_concurrently(
        feed_df.sparkSession, get_first_versions, TRANSACTION_TABLES
    )
    arrivals_by_table = dict(zip(TRANSACTION_TABLES, first_version_dfs, strict=True))
    delay_dfs = []
    for child_table in TRANSACTION_TABLES:
        for foreign_key in (
            fk
            for fk in OPERATIONAL[child_table].foreign_keys
            if fk.parent in arrivals_by_table
        ):
            parent_arrivals_df = arrivals_by_table[foreign_key.parent].select(
                *foreign_key.parent_columns, "arrival_date"
            )
            parent_df = parent_arrivals_df.toDF(*foreign_key.columns, "parent_date")
            child_counts_df = (
                arrivals_by_table[child_table]
                .groupBy(*foreign_key.columns, "arrival_date")
                .count()
            )
            delay_dfs.append(
                child_counts_df.join(
                    parent_df, list(foreign_key.columns), "left"
                ).selectExpr(
                    f"'{child_table}' AS child_table",
                    f"'{foreign_key.parent}' AS parent_table",
                    "arrival_date",
                    "count",
                    "datediff(parent_date, arrival_date) AS wait",
                )
            )
    return (
        union_all(delay_dfs)
        .groupBy("child_table", "parent_table", "arrival_date")
        .agg(
            F.sum("count").alias("children"),
            F.expr("sum(IF(wait <= 0, count, 0))").alias("on_time"),
            F.expr("sum(IF(wait > 0, count, 0))").alias("late"),
            F.expr("sum(IF(wait IS NULL, count, 0))").alias("unresolved"),
            F.expr("max(wait) FILTER (WHERE wait > 0)").alias("max_wait_days"),
        )
    )
