"""Passenger journeys and connections. Legs are active tickets deduplicated by passport and flight."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import (
    HOUR_MICROS,
    MINUTE_MICROS,
    micros_between,
    month_start,
)
from skyledger.functions.measures import is_operated, ratio
from skyledger.model import FLIGHT_KEY, Tables
from skyledger.network.connections import MIN_CONNECTION_MICROS
from skyledger.network.rotations import FLIGHT_SORT_COLUMNS
from skyledger.operators.ordered import OrderedGroups, build_ordered_groups
from skyledger.operators.sales import get_active_tickets, join_flights_to_routes

MAX_LAYOVER_MICROS = 6 * HOUR_MICROS


def _legs_with_previous(tables: Tables, *flight_columns: str) -> OrderedGroups:
    """Return each passenger's legs in departure order, with the preceding leg as ``previous``."""
    passenger_flights_df = (
        get_active_tickets(tables).select("passenger_passport", *FLIGHT_KEY).distinct()
    )
    leg_columns = [
        "origin_airport",
        "destination_airport",
        "arrival_time",
        *flight_columns,
    ]
    legs_df = passenger_flights_df.join(
        join_flights_to_routes(tables), FLIGHT_KEY
    ).select("passenger_passport", *FLIGHT_SORT_COLUMNS, *leg_columns)
    return build_ordered_groups(
        legs_df, ["passenger_passport"], FLIGHT_SORT_COLUMNS
    ).with_previous("previous", F.struct(leg_columns))


def _layover_micros() -> Column:
    return micros_between("previous.arrival_time", "departure_time")


def _is_connection() -> Column:
    """Check whether a leg departs from the previous leg's destination within six hours and is not a return flight."""
    return (
        (F.col("origin_airport") == F.col("previous.destination_airport"))
        & (F.col("destination_airport") != F.col("previous.origin_airport"))
        & _layover_micros().between(0, MAX_LAYOVER_MICROS)
    )


def passenger_journeys(tables: Tables) -> DataFrame:
    """Compute origin-destination demand by sessionizing each passenger's connecting legs into journeys."""
    sessionized_legs = _legs_with_previous(tables).with_run_number(
        "journey", continues=_is_connection()
    )
    journeys_df = sessionized_legs.rows.groupBy("passenger_passport", "journey").agg(
        F.min_by("origin_airport", F.struct(FLIGHT_SORT_COLUMNS)).alias(
            "origin_airport"
        ),
        F.max_by("destination_airport", F.struct(FLIGHT_SORT_COLUMNS)).alias(
            "destination_airport"
        ),
        F.count("*").cast("int").alias("legs"),
    )
    return journeys_df.groupBy("origin_airport", "destination_airport", "legs").agg(
        F.count("*").alias("journeys"),
        F.count_distinct("passenger_passport").alias("passengers"),
    )


def missed_connections(tables: Tables) -> DataFrame:
    """Count booked connections, and those missed due to cancellation or delay, per transfer airport and month.

    The minimum connection time is 45 minutes. A layover below that after applying both flights' delays counts as
    ``broken_by_delay`` if the scheduled layover met the minimum, and as ``too_short_as_booked`` otherwise.
    """
    net_delay_minutes = F.col("previous.delay_minutes").cast("bigint") - F.col(
        "delay_minutes"
    )
    cancelled = ~is_operated() | (F.col("previous.status") == "CANCELLED")
    actual_too_short = (
        _layover_micros() - net_delay_minutes * MINUTE_MICROS < MIN_CONNECTION_MICROS
    )
    scheduled_too_short = _layover_micros() < MIN_CONNECTION_MICROS
    connections_df = _legs_with_previous(tables, "status", "delay_minutes").rows.filter(
        _is_connection()
    )
    return connections_df.groupBy(
        F.col("origin_airport").alias("hub_airport"),
        month_start("scheduled_date").alias("flight_month"),
    ).agg(
        F.count("*").alias("connections"),
        F.count_if(cancelled).alias("broken_by_cancellation"),
        F.count_if(actual_too_short & ~scheduled_too_short & ~cancelled).alias(
            "broken_by_delay"
        ),
        F.count_if(actual_too_short & scheduled_too_short & ~cancelled).alias(
            "too_short_as_booked"
        ),
        ratio(F.count_if(cancelled | actual_too_short), F.count("*")).alias(
            "missed_share"
        ),
    )
