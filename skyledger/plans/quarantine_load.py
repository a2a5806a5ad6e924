"""Backfill an entire feed in one batch: quarantine invalid lines and upsert the latest valid line for each key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.model import OPERATIONAL, Table, Tables
from skyledger.model.table import unconstrained_table
from skyledger.operators import merge
from skyledger.operators.parse import is_valid
from skyledger.session import map_concurrently
from skyledger.sources.feed import LINE_ORDER, parse_feed
from skyledger.sources.scratch import materialize
from skyledger.sources.store import TableStore

QUARANTINE = unconstrained_table(
    "quarantine",
    line_id="bigint",
    delivery_date="date",
    table_name="string",
    raw_line="string",
    faults="string",
)

_OUTCOMES = ("quarantined", "superseded", "inserted", "unchanged", "updated")


def _to_outcome_counts(
    df: DataFrame, table: Table, outcome_sql: str, count_sql: str = "1"
) -> DataFrame:
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"{outcome_sql} AS outcome",
        f"bigint({count_sql}) AS lines",
    )


def load_with_quarantine(
    stored_tables: Tables, feed_df: DataFrame, store: TableStore
) -> DataFrame:
    """Publish the twelve merged tables and ``quarantine``, and return each table's line counts by outcome.

    Violations never block the load: missing parents and duplicates in unique columns are left to the quality checks.
    """
    draft = store.draft()
    draft.create(QUARANTINE)

    def load_table(table: Table) -> tuple[DataFrame, DataFrame]:
        parsed_df = parse_feed(feed_df, table)
        lines_df = materialize(
            parsed_df.withColumn("raw_line", F.when(~is_valid(), parsed_df.raw_line))
        )
        valid_df = lines_df.filter(is_valid()).select(*LINE_ORDER, *table.columns)
        latest_df = merge.latest(
            valid_df,
            table.key,
            LINE_ORDER,
            table.kept_columns,
            valid_lines=F.count("*"),
        )
        latest_df = materialize(
            merge.with_change_kind(
                latest_df, stored_tables[table.name], table.key, table.delivered_columns
            )
        )
        draft.replace(
            table,
            merge.upsert(
                stored_tables[table.name], latest_df, table.key, table.kept_columns
            ),
        )
        invalid_df = lines_df.filter(~is_valid()).select(QUARANTINE.columns)
        outcome_dfs = [
            _to_outcome_counts(invalid_df, table, "'quarantined'"),
            _to_outcome_counts(latest_df, table, "'superseded'", "valid_lines - 1"),
            _to_outcome_counts(latest_df, table, "change_kind"),
            _to_outcome_counts(draft[table.name], table, "'row_count'", "count(*)"),
        ]
        return invalid_df, merge.union_all(outcome_dfs)

    invalid_dfs, outcome_dfs = zip(
        *map_concurrently(store.spark, load_table, OPERATIONAL.values()), strict=True
    )
    draft.append(QUARANTINE, merge.union_all(invalid_dfs))
    draft.publish(job="catch-up")

    sum_exprs = [
        F.expr(f"sum(IF(outcome = '{name}', lines, 0))").alias(name)
        for name in (*_OUTCOMES, "row_count")
    ]
    counts_df = merge.union_all(outcome_dfs).groupBy("table_name").agg(*sum_exprs)
    return counts_df.selectExpr(
        "table_name", f"{' + '.join(_OUTCOMES)} AS lines_read", *_OUTCOMES, "row_count"
    )
