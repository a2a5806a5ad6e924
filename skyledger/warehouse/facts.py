"""Build the new rows for the fact and bridge tables.

An initial load joins each pair of full tables once: the flight fact aggregates the tickets already joined for the
sales fact, and the service fact is read from the bridge. A refresh materializes its new rows and prefilters every
joined table by their keys, so the large tables are scanned but only their matching rows are shuffled.

Facts are dated by their flight's scheduled date. Cancelled tickets and their services are loaded like any others;
only the flight fact's aggregates and the reports exclude them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import to_date_key, from_date_key
from skyledger.model import FLIGHT_KEY, Tables
from skyledger.model import warehouse as model
from skyledger.operators.key_filter import apply_bloom_filter
from skyledger.operators.merge import hint_shuffle_hash
from skyledger.operators.sales import flights_with_sales
from skyledger.operators.skew import find_hot_keys, salted_join
from skyledger.operators.snowflake import with_dimension_key
from skyledger.sources.scratch import materialize
from skyledger.sources.store import read_prefiltered
from skyledger.warehouse.inputs import LoadInputs

# A ticket gets a passenger_key only through a booking on a loaded flight.
SALE_IS_COMPLETE = "passenger_key IS NOT NULL"

_ACCOUNT_COLUMN = "passenger_passport"
_BOOKING_COLUMNS = [
    "booking_ref",
    _ACCOUNT_COLUMN,
    *FLIGHT_KEY,
    "payment_method",
    "payment_status",
]


def with_time_id(flights: DataFrame) -> DataFrame:
    return flights.withColumn("time_id", to_date_key("scheduled_date"))


def _with_flight_keys(flights: DataFrame, warehouse: Tables) -> DataFrame:
    flights = with_dimension_key(flights, warehouse, "dim_aircraft", "tail_number")
    flights = with_dimension_key(flights, warehouse, "dim_airline", "airline_code")
    return with_dimension_key(flights, warehouse, "dim_route", "route_code")


def _get_passenger_versions(load: LoadInputs) -> DataFrame:
    return load.warehouse["dim_passenger"].selectExpr(
        f"passport_number AS {_ACCOUNT_COLUMN}", "passenger_key"
    )


def _with_passenger_key(
    df: DataFrame, versions: DataFrame, salt_column: str, how: str = "inner"
) -> DataFrame:
    """Add the key of each passenger's latest version, so multiple versions never duplicate fact rows."""
    latest = versions.groupBy(_ACCOUNT_COLUMN).agg(
        F.max("passenger_key").alias("passenger_key")
    )
    return salted_join(
        df,
        hint_shuffle_hash(latest),
        _ACCOUNT_COLUMN,
        find_hot_keys(df, _ACCOUNT_COLUMN),
        salt_column,
        how,
    )


def _enrich_tickets(tickets: DataFrame, load: LoadInputs) -> DataFrame:
    """Add booking columns, the passenger key and flight columns to the new rows of a refresh."""
    bookings = read_prefiltered(
        load.source, "booking", tickets, ["booking_ref"]
    ).select(_BOOKING_COLUMNS)
    ticket_bookings = materialize(
        tickets.join(hint_shuffle_hash(bookings), "booking_ref")
    )
    versions = apply_bloom_filter(
        _get_passenger_versions(load), ticket_bookings, [_ACCOUNT_COLUMN]
    )
    flights = with_time_id(
        read_prefiltered(load.source, "flight", ticket_bookings, FLIGHT_KEY)
    )
    return _with_passenger_key(ticket_bookings, versions, "ticket_number").join(
        flights, FLIGHT_KEY
    )


def build_sales_facts(tickets: DataFrame, load: LoadInputs) -> DataFrame:
    """Build sales fact rows for new tickets. ``tickets`` is read twice, so it should be materialized."""
    return _with_flight_keys(_enrich_tickets(tickets, load), load.warehouse)


def fact_ticket_sales(load: LoadInputs) -> DataFrame:
    """Build a row per new ticket whose booking, passenger and flight exist, and whose flight dimensions are loaded.

    An initial load also returns the remaining tickets. They fail ``SALE_IS_COMPLETE`` and must be excluded from the
    fact table.
    """
    tickets = load.new_tickets
    if load.is_refresh:
        return build_sales_facts(tickets, load)
    # Add dimension keys to bookings before joining tickets, so the wide fact rows are never shuffled.
    bookings = _with_passenger_key(
        load.source["booking"], _get_passenger_versions(load), "booking_ref", "left"
    )
    bookings = bookings.join(
        hint_shuffle_hash(_with_flight_keys(load.source["flight"], load.warehouse)),
        FLIGHT_KEY,
    )
    return with_time_id(tickets.join(bookings, "booking_ref", "left"))


def _tickets_with_flight(load: LoadInputs) -> DataFrame:
    tickets = load.joined(model.FACT_TICKET_SALES)
    if tickets is None:
        return load.source["ticket"].join(
            hint_shuffle_hash(load.source["booking"]), "booking_ref"
        )
    return tickets.withColumn("scheduled_date", from_date_key("time_id"))


def fact_flight_performance(load: LoadInputs) -> DataFrame:
    """Build a row per new flight whose dimensions are loaded. Totals include tickets with an unknown passenger."""
    flights = load.unloaded(model.FACT_FLIGHT_PERFORMANCE)
    if model.FACT_FLIGHT_PERFORMANCE.name not in load.stored:
        return _with_flight_keys(
            flights_with_sales(flights, _tickets_with_flight(load)), load.warehouse
        )
    flights = materialize(_with_flight_keys(flights, load.warehouse))
    bookings = materialize(
        read_prefiltered(load.source, "booking", flights, FLIGHT_KEY).select(
            "booking_ref", *FLIGHT_KEY
        )
    )
    tickets = read_prefiltered(load.source, "ticket", bookings, ["booking_ref"])
    return flights_with_sales(flights, tickets.join(bookings, "booking_ref"))


def bridge_ticket_service(load: LoadInputs) -> DataFrame:
    """Build rows for new purchases of known services. Rows without ``ticket_loaded`` must be excluded from the bridge.

    In an initial load, rows also include the sale's date and passenger keys for reuse by the service fact.
    """
    purchases = load.unloaded(model.BRIDGE_TICKET_SERVICE).filter(
        "service_key IS NOT NULL"
    )
    extra_columns = () if load.is_refresh else ("time_id", "passenger_key")
    sales = load.warehouse["fact_ticket_sales"].selectExpr(
        "ticket_number", *extra_columns, "true AS ticket_loaded"
    )
    return purchases.join(
        hint_shuffle_hash(load.among_candidates(sales, model.BRIDGE_TICKET_SERVICE)),
        "ticket_number",
        "left",
    )


def fact_ticket_service(load: LoadInputs) -> DataFrame:
    """Enrich new bridge rows with the source's current date and passenger, which a rebooking may have changed."""
    fact = model.FACT_TICKET_SERVICE
    if (purchases := load.joined(model.BRIDGE_TICKET_SERVICE)) is not None:
        return load.only_new(purchases, fact)
    if not load.is_refresh:
        # All sales facts were built from the same source, so one join replaces four.
        sales = load.warehouse["fact_ticket_sales"].select(
            "ticket_number", "time_id", "passenger_key"
        )
        return (
            load.unloaded(fact)
            .filter("service_key IS NOT NULL")
            .join(hint_shuffle_hash(sales), "ticket_number")
        )
    purchases = load.new_links
    tickets = read_prefiltered(
        load.source, "ticket", purchases, ["ticket_number"]
    ).select("ticket_number", "booking_ref")
    return _enrich_tickets(materialize(purchases.join(tickets, "ticket_number")), load)
