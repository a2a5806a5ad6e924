"""Run the operational loads from a data directory into scratch stores. Each returns the loaded rows or an audit."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import utc_date
from skyledger.model import OPERATIONAL, WAREHOUSE
from skyledger.model.operational import BOOKING
from skyledger.model.table import LOAD_TIME, MONEY, unconstrained_table
from skyledger.operators.merge import conform_to_schema, union_all
from skyledger.plans import load_findings, quarantine_load, setup
from skyledger.plans.load_audit import build_load_audit
from skyledger.session import run_concurrently
from skyledger.sources.feed import list_feed_deliveries, read_feed, read_feed_lines
from skyledger.sources.scratch import create_scratch_folder
from skyledger.sources.store import Snapshot, TableStore, create_scratch_store
from skyledger.sources.tables import create_literal_df, read_stored_tables

_LOOKUP_ROW = unconstrained_table(
    "lookup_row",
    table_name="string",
    code="string",
    name="string",
    parent_code="string",
    detail="string",
    is_active="boolean",
    distance_km="smallint",
    base_price=MONEY,
)

# Column mapping from each lookup table to the combined lookup schema.
_LOOKUP_COLUMNS = {
    "country": {"country_code": "code", "country_name": "name"},
    "city": {"city_code": "code", "city_name": "name", "country_code": "parent_code"},
    "airport": {
        "iata_code": "code",
        "airport_name": "name",
        "city_code": "parent_code",
        "timezone": "detail",
    },
    "airline": {
        "iata_code": "code",
        "airline_name": "name",
        "country_code": "parent_code",
    },
    "route": {
        "route_code": "code",
        "origin_airport": "parent_code",
        "destination_airport": "detail",
    },
    "service": {"service_code": "code", "service_name": "name", "category": "detail"},
}


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all deliveries in one batch, quarantine invalid lines, and count each table's lines by outcome."""
    store = create_scratch_store(spark, "catch-up")
    return quarantine_load.load_with_quarantine(
        read_stored_tables(spark, data_dir), read_feed(spark, data_dir), store
    )
