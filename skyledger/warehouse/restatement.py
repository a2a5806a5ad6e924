"""Restatement of the flight fact. The regular load is append-only, so the totals in existing rows go stale."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.model import Tables
from skyledger.model.warehouse import FACT_FLIGHT_PERFORMANCE
from skyledger.operators.sales import join_tickets_to_bookings, flights_with_sales
from skyledger.sources.store import Snapshot, TableStore
from skyledger.warehouse.facts import with_time_id
from skyledger.warehouse.load import WarehouseLoad

RESTATED_COLUMNS = ("status", "delay_minutes", "tickets_sold", "total_revenue")


def compute_restated_flights(fact: DataFrame, source: Tables) -> DataFrame:
    """Return the fact rows whose status, delay or totals have changed, with updated values and their existing keys."""
    join_keys = list(FACT_FLIGHT_PERFORMANCE.key)
    flights = flights_with_sales(
        with_time_id(source["flight"]), join_tickets_to_bookings(source)
    )
    joined = fact.join(
        flights.select(*join_keys, F.struct(*RESTATED_COLUMNS).alias("now")), join_keys
    )
    changed = joined.filter(F.col("now") != F.struct(*RESTATED_COLUMNS))
    return changed.drop(*RESTATED_COLUMNS).select("*", "now.*").drop("now")


def restate_flight_fact(source: Tables, store: TableStore, load_date: date) -> Snapshot:
    """Upsert new and changed flights in a single commit. Unchanged rows are not rewritten."""
    fact = FACT_FLIGHT_PERFORMANCE
    load = WarehouseLoad(source, store, load_date)
    load.write([fact.name])
    load.draft.upsert(fact, compute_restated_flights(load.draft[fact.name], source))
    return load.publish(restated=[fact.name])
