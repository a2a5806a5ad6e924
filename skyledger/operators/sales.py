"""Ticket, booking and flight joins shared by most jobs. Rows with a missing parent are dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import (
    cast_to_total,
    is_active_ticket,
    sales_totals,
    rollup_sales_totals,
)
from skyledger.model import FLIGHT_KEY, Tables


def join_tickets_to_bookings(tables: Tables) -> DataFrame:
    """Join tickets of any status to their bookings."""
    return tables["ticket"].join(tables["booking"], "booking_ref")


def get_active_tickets(tables: Tables) -> DataFrame:
    return join_tickets_to_bookings(tables).filter(is_active_ticket())


def aggregate_sales_by_flight(
    tickets_df: DataFrame, *extra_group_columns: str
) -> DataFrame:
    """Aggregate active ticket sales by flight, so that a later join to flights handles one row per flight."""
    return (
        tickets_df.filter(is_active_ticket())
        .groupBy(*FLIGHT_KEY, *extra_group_columns)
        .agg(*sales_totals())
    )


def aggregate_sales_by_route(tables: Tables) -> DataFrame:
    """Return every route that has active tickets, with ``tickets_sold`` and ``total_revenue``."""
    flight_sales_df = aggregate_sales_by_flight(join_tickets_to_bookings(tables)).join(
        tables["flight"], FLIGHT_KEY
    )
    return (
        flight_sales_df.groupBy("route_code")
        .agg(*rollup_sales_totals())
        .join(tables["route"], "route_code")
    )


def flights_with_sales(flights_df: DataFrame, tickets_df: DataFrame) -> DataFrame:
    """Add ``tickets_sold`` and ``total_revenue``. Flights without active tickets are kept with zero totals."""
    flight_sales_df = flights_df.join(
        aggregate_sales_by_flight(tickets_df), FLIGHT_KEY, "left"
    )
    return flight_sales_df.withColumns(
        {
            "tickets_sold": F.zeroifnull("tickets_sold"),
            "total_revenue": cast_to_total("total_revenue"),
        }
    )


def join_flights_to_routes(tables: Tables) -> DataFrame:
    """Join flights to their routes to add the airports and distance."""
    return tables["flight"].join(tables["route"], "route_code")
