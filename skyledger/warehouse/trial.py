"""Helpers that load a data folder into a scratch warehouse for end-to-end jobs."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from skyledger.model import OPERATIONAL, WAREHOUSE
from skyledger.model.warehouse import FACTS
from skyledger.plans.setup import bootstrap_store
from skyledger.session import map_concurrently
from skyledger.sources.feed import get_latest_valid_lines, read_feed
from skyledger.sources.store import Snapshot, create_scratch_store
from skyledger.sources.tables import STORED_AS_OF, read_stored_tables
from skyledger.warehouse.inputs import SOURCE_MAPPINGS
from skyledger.warehouse.load import load_warehouse, with_ancestors


def run_initial_load(spark: SparkSession, data_dir: str, *names: str) -> Snapshot:
    """Load the named tables and their upstream dependencies from the stored tables into a new warehouse."""
    return load_warehouse(
        read_stored_tables(spark, data_dir),
        create_scratch_store(spark, "warehouse"),
        STORED_AS_OF,
        names,
    )


def build_source_snapshots(
    spark: SparkSession, data_dir: str, names: Iterable[str] = WAREHOUSE
) -> tuple[Snapshot, Snapshot, date]:
    """Return source snapshots for the named warehouse tables before and after upserting the feed's valid lines,
    along with the latest delivery date."""
    target_names = with_ancestors(names)
    source_names = {SOURCE_MAPPINGS[name].name for name in target_names} | (
        {"booking", "ticket"} if FACTS.keys() & target_names else set()
    )
    stored = bootstrap_store(
        create_scratch_store(spark, "operational"), data_dir, source_names
    )
    feed = read_feed(spark, data_dir)
    draft = stored.store.draft()
    map_concurrently(
        spark,
        lambda table: draft.upsert(table, get_latest_valid_lines(feed, table)),
        map(OPERATIONAL.get, source_names),
    )
    latest_delivery_date = (
        feed.filter(feed.table_name.isin(*OPERATIONAL))
        .agg(F.max("delivery_date"))
        .first()[0]
    )
    return stored, draft.publish(job="catch-up"), latest_delivery_date or STORED_AS_OF


def load_and_refresh(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[Snapshot, Snapshot]:
    """Return snapshots of a new warehouse after its initial load and after a refresh from the merged tables."""
    stored, merged, load_date = build_source_snapshots(spark, data_dir, [name])
    store = create_scratch_store(spark, "warehouse")
    return load_warehouse(stored, store, STORED_AS_OF, [name]), load_warehouse(
        merged, store, load_date, [name]
    )
