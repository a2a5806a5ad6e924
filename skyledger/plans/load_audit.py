"""Audit each delivery's effect on each operational table, using row counts from the published files.

Rows are never deleted, so a table's row count at any version is the number of keys first written at or before it.
Base rows are only counted; just the delivered keys are grouped and looked up in the base. A rewrite, such as a
compaction, loses each key's first write version, so it starts a new table *generation* that is counted separately.
"""

from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.keys import encode_key
from skyledger.model import OPERATIONAL
from skyledger.operators.key_filter import apply_bloom_filter
from skyledger.operators.merge import union_all
from skyledger.plans.operational_load import delivery_history
from skyledger.session import map_concurrently
from skyledger.sources.scratch import materialize
from skyledger.sources.store import CHANGE_ORDER, Snapshot, TableStore
from skyledger.sources.tables import create_empty_df, create_literal_df

_KEY_SCHEMA = "generation int, row_key string, written int"
_SIZE_SCHEMA = "table_name string, version int, generation int"
_LOG_SCHEMA = "version int, delivery_date date, table_name string, lines_read bigint, accepted boolean"


def _group_snapshots_by_generation(
    snapshots: list[Snapshot],
) -> Iterator[tuple[str, list[Snapshot]]]:
    """Yield each table's name with each group of consecutive snapshots that share its base folders."""
    for name in OPERATIONAL:
        table_snapshots = [
            (snapshot.files[name].folders, snapshot)
            for snapshot in snapshots
            if name in snapshot
        ]
        for _, group in groupby(table_snapshots, key=lambda entry: entry[0]):
            yield name, [snapshot for _, snapshot in group]


def count_rows_per_snapshot(store: TableStore, snapshots: list[Snapshot]) -> DataFrame:
    """Return each operational table's ``row_count`` per snapshot. ``snapshots`` must be ordered oldest first."""
    empty_df = create_empty_df(store.spark, _KEY_SCHEMA)
    generations = list(_group_snapshots_by_generation(snapshots))
    table_versions = [
        (name, snapshot.version, index)
        for index, (name, group) in enumerate(generations)
        for snapshot in group
    ]

    def read_keys(files_attr: str) -> DataFrame:
        def read_generation_keys(index: int) -> DataFrame:
            name, (*_, last_snapshot) = generations[index]
            df = last_snapshot.read_writes(
                name, getattr(last_snapshot.files[name], files_attr)
            )
            row_key_sql = encode_key(OPERATIONAL[name].key)
            write_version_sql = f"zeroifnull({CHANGE_ORDER})"
            return df.selectExpr(
                f"{index} AS generation",
                f"{row_key_sql} AS row_key",
                f"{write_version_sql} AS written",
            )

        return union_all(
            [
                empty_df,
                *map_concurrently(
                    store.spark, read_generation_keys, range(len(generations))
                ),
            ]
        )

    base_df = read_keys("folders")
    delivered_df = materialize(read_keys("changes"))
    key_columns = ["generation", "row_key"]
    first_writes_df = (
        delivered_df.union(apply_bloom_filter(base_df, delivered_df, key_columns))
        .groupBy(key_columns)
        .agg(F.min("written").alias("written"))
    )
    insert_counts_df = (
        base_df.unionByName(first_writes_df.filter("written > 0"))
        .groupBy("generation", "written")
        .count()
    )
    return (
        create_literal_df(store.spark, table_versions, _SIZE_SCHEMA)
        .join(insert_counts_df, "generation", "left")
        .groupBy("table_name", "version")
        .agg(F.expr("sum(IF(written <= version, count, 0)) AS row_count"))
    )


def _build_log_entry(snapshot: Snapshot, table_name: str) -> tuple:
    metadata = snapshot.note
    accepted = table_name in metadata["applied"] or not metadata["rejected"]
    return (
        snapshot.version,
        metadata["load_date"],
        table_name,
        metadata["lines_read"].get(table_name, 0),
        accepted,
    )


def build_load_audit(store: TableStore) -> DataFrame:
    """Return one row per recorded delivery and table with lines read, acceptance status and resulting row counts."""
    loads = delivery_history(store)
    versions = {
        version for load in loads for version in (load.version - 1, load.version)
    }
    row_counts_df = count_rows_per_snapshot(
        store,
        [snapshot for snapshot in store.history() if snapshot.version in versions][
            ::-1
        ],
    )
    previous_row_count = F.lag("row_count", default=0).over(
        Window.partitionBy("table_name").orderBy("version")
    )
    log_entries = [
        _build_log_entry(load, name)
        for load in loads
        for name in OPERATIONAL
        if name in load
    ]
    return (
        row_counts_df.withColumn(
            "rows_inserted", F.col("row_count") - previous_row_count
        )
        .join(
            create_literal_df(store.spark, log_entries, _LOG_SCHEMA),
            ["table_name", "version"],
        )
        .withColumn(
            "rows_updated", F.expr("IF(accepted, lines_read - rows_inserted, 0)")
        )
        .orderBy("version", "table_name")
        .select(
            "delivery_date",
            "table_name",
            "lines_read",
            "accepted",
            "rows_inserted",
            "rows_updated",
            "row_count",
        )
    )
