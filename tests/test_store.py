import shutil
from pathlib import Path

import pytest

from skyledger.model.table import unconstrained_table
from skyledger.plans.setup import append_tables, compact_tables, reset_tables
from skyledger.sources import filesystem
from skyledger.sources.scratch import (
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)
from skyledger.sources.store import TableStore, read_prefiltered
from skyledger.sources.tables import LazyTables
from tests.comparing import collect_sorted_rows

FARES = unconstrained_table("fares", ("code",), code="string", price="int")
TAXES = unconstrained_table("taxes", ("code",), code="string", price="int")


def create_prices_df(spark, **prices: int):
    values_sql = ", ".join(f"('{code}', {price})" for code, price in prices.items())
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS prices(code, price)")


def upsert(store: TableStore, **prices: int):
    draft = store.draft()
    draft.upsert(FARES, create_prices_df(store.spark, **prices))
    return draft.publish()


def test_publish_makes_all_tables_visible_atomically(spark, store):
    draft = store.draft()
    draft.append(FARES, create_prices_df(spark, a=1))
    draft.append(TAXES, create_prices_df(spark, b=2))
    assert collect_sorted_rows(draft["fares"]) == [("a", 1)]
    assert list(store.latest()) == []
    draft.publish(job="test")
    assert list(store.latest()) == ["fares", "taxes"] and store.latest().note == {
        "job": "test"
    }


def test_latest_upsert_wins_and_old_snapshots_stay_readable(store):
    first_snapshot = upsert(store, a=1, b=1)
    upsert(store, b=2, c=2)
    upsert(store, b=0)
    assert collect_sorted_rows(store.latest()["fares"]) == [
        ("a", 1),
        ("b", 0),
        ("c", 2),
    ]
    assert collect_sorted_rows(compact_tables(store)["fares"]) == [
        ("a", 1),
        ("b", 0),
        ("c", 2),
    ]
    assert store.latest().files["fares"].changes == []
    assert collect_sorted_rows(first_snapshot["fares"]) == [("a", 1), ("b", 1)]


def test_upsert_does_not_rewrite_table(store):
    for price in range(20):
        files = upsert(store, a=price).files["fares"]
    assert (files.folders, len(files.changes)) == ([], 20)
    assert collect_sorted_rows(store.latest()["fares"]) == [("a", 19)]


def test_incremental_read_returns_changes_across_compaction(store):
    base_snapshot = upsert(store, a=1, b=1)
    upsert(store, b=2)
    compact_tables(store)
    latest_snapshot = upsert(store, c=3)
    assert collect_sorted_rows(
        latest_snapshot.written_since(base_snapshot.identity, "fares"), "code"
    ) == [("b",), ("c",)]
    assert latest_snapshot.written_since(latest_snapshot.identity, "fares").isEmpty()
    assert latest_snapshot.written_since("of another store", "fares") is None


def test_prefiltered_read_returns_only_current_row_versions(spark, store):
    upsert(store, a=1, b=1, c=2)
    latest_snapshot = upsert(store, b=2, c=1)
    prefiltered_df = read_prefiltered(
        latest_snapshot, "fares", create_prices_df(spark, any=1), ["price"]
    )
    assert collect_sorted_rows(prefiltered_df.filter("price = 1")) == [
        ("a", 1),
        ("c", 1),
    ]


def test_publish_fails_on_concurrent_write_conflict(store):
    stale_draft = store.draft()
    upsert(store, a=1)
    with pytest.raises(FileExistsError):
        stale_draft.publish()


def test_reset_empties_tables_and_preserves_schema_and_files(store):
    upsert(store, a=1)
    files = set(Path(store.root).rglob("*.parquet"))
    reset_tables(store, [FARES, TAXES])
    for df in store.latest().values():
        assert df.dtypes == [("code", "string"), ("price", "int")] and df.count() == 0
    assert set(Path(store.root).rglob("*.parquet")) == files


def test_copied_store_reads_from_new_location(spark, store, tmp_path):
    upsert(store, a=1)
    copied_df = TableStore(
        spark, str(shutil.copytree(store.root, tmp_path / "copy"))
    ).latest()["fares"]
    assert collect_sorted_rows(copied_df) == [("a", 1)] and all(
        "/copy/" in path for path in copied_df.inputFiles()
    )


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_scoped_folders(spark):
    unscoped_dir = create_scratch_folder(spark, "lasting")
    with short_lived_scratch():
        scoped_dir = create_scratch_folder(spark, "passing")
        assert filesystem.exists(spark, scoped_dir)
    assert filesystem.exists(spark, unscoped_dir) and not filesystem.exists(
        spark, scoped_dir
    )
    assert scoped_dir.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_lazy_table_stays_readable_after_scratch_scope_exits(spark):
    tables = LazyTables(
        ["fares"], lambda name: materialize(create_prices_df(spark, a=1))
    )
    with short_lived_scratch():
        assert tables["fares"].count() == 1
    assert collect_sorted_rows(tables["fares"]) == [("a", 1)]


def test_compaction_merges_appended_folders(spark, store):
    for price in (1, 2):
        append_tables(store, [TAXES], {"taxes": create_prices_df(spark, a=price)})
    compacted_snapshot = compact_tables(store)
    assert len(compacted_snapshot.files["taxes"].folders) == 1 and collect_sorted_rows(
        compacted_snapshot["taxes"]
    ) == [("a", 1), ("a", 2)]
