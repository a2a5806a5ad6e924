"""Create, reset, bootstrap and compact a store's tables."""

from collections.abc import Iterable
from datetime import date

from skyledger.model import OPERATIONAL, Table, Tables
from skyledger.session import map_concurrently
from skyledger.sources.store import COMPACTION, Snapshot, TableStore
from skyledger.sources.tables import (
    PLACE_KINDS,
    STORED_AS_OF,
    stored_path,
    read_stored_tables,
)


def reset_tables(store: TableStore, tables: Iterable[Table]) -> Snapshot:
    """Publish empty tables with their declared schemas, whether or not they already exist.

    Deliveries loaded before a reset are treated as new afterwards.
    """
    draft = store.draft()
    draft.reset(*tables)
    return draft.publish(job="reset")


def append_tables(
    store: TableStore, tables: Iterable[Table], dfs_by_table: Tables
) -> Snapshot:
    """Append to multiple tables in a single commit, without validation."""
    draft = store.draft()
    map_concurrently(
        store.spark, lambda table: draft.append(table, dfs_by_table[table.name]), tables
    )
    return draft.publish(job="append")


def bootstrap_store(
    store: TableStore,
    data_dir: str,
    table_names: Iterable[str] = OPERATIONAL,
    as_of: date = STORED_AS_OF,
) -> Snapshot:
    """Initialize an operational store from ``data_dir``. Only countries and cities, which share a file, are copied."""
    draft = store.draft()
    stored_tables = read_stored_tables(store.spark, data_dir)

    def bootstrap_table(name: str) -> None:
        if name in PLACE_KINDS:
            draft.replace(OPERATIONAL[name], stored_tables[name])
        else:
            draft.adopt(OPERATIONAL[name], stored_path(data_dir, name))

    map_concurrently(store.spark, bootstrap_table, table_names)
    return draft.publish(job="adopt", load_date=as_of.isoformat())


def compact_tables(
    store: TableStore, table_names: Iterable[str] | None = None
) -> Snapshot:
    """Compact each table with pending upserts or multiple folders into one base folder, which is cheaper to read."""
    draft = store.draft()
    files_by_table = {
        name: draft.files[name]
        for name in (draft if table_names is None else table_names)
    }
    fragmented_tables = [
        name
        for name, files in files_by_table.items()
        if files.changes or len(files.folders) > 1
    ]
    map_concurrently(store.spark, draft.compact, fragmented_tables)
    return draft.publish(job=COMPACTION) if fragmented_tables else draft.base
