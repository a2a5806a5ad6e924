"""Compute onward connections for each arriving flight without joining arrivals to departures.

That join grows quadratically with a hub's traffic. Instead, each departure is converted to the interval of arrival
times that can connect to it, and a single sweep-line pass sums the intervals that cover each arrival.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import MINUTE_MICROS, floor_to_units
from skyledger.functions.measures import is_operated
from skyledger.model import FLIGHT_KEY, Tables
from skyledger.operators.ordered import build_ordered_groups, sum_covering_intervals
from skyledger.operators.sales import join_flights_to_routes

MIN_CONNECTION_MICROS = 45 * MINUTE_MICROS
MAX_CONNECTION_MICROS = 240 * MINUTE_MICROS

# Departures are counted per hub in four scopes (grouping sets): overall, by airline, by destination, and by both.
_SCOPE_COLUMNS = ["hub", "one_airline", "airline", "one_airport", "airport"]


def _explode_scopes(
    flights_df: DataFrame, hub_column: str, spoke_column: str, *extra_columns: str
) -> DataFrame:
    scopes_sql = ", ".join(
        f"struct({by_airline} AS one_airline, {by_airport} AS one_airport)"
        for by_airline in (False, True)
        for by_airport in (False, True)
    )
    return flights_df.selectExpr("*", f"inline(array({scopes_sql}))").selectExpr(
        f"{hub_column} AS hub",
        "one_airline",
        "IF(one_airline, airline_code, '') AS airline",
        "one_airport",
        f"IF(one_airport, {spoke_column}, '') AS airport",
        *extra_columns,
    )


def _build_destination_intervals(flights_df: DataFrame) -> DataFrame:
    """Build non-overlapping intervals of the arrival times at each hub that can connect to each destination.

    Intervals of departures less than one connection window apart overlap, so they are first merged by aggregation.
    This bounds the row count per airport pair by the number of time buckets.
    """
    pair_key = ["origin_airport", "destination_airport"]
    time_bucket = floor_to_units(
        F.col("departs"), MAX_CONNECTION_MICROS - MIN_CONNECTION_MICROS
    ).alias("period")
    merged_df = flights_df.groupBy(*pair_key, time_bucket).agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    previous_end = F.lag("end").over(Window.partitionBy(pair_key).orderBy("period"))
    return merged_df.withColumn("start", F.greatest("start", previous_end)).selectExpr(
        "origin_airport AS hub",
        "false AS one_airline",
        "'' AS airline",
        "false AS one_airport",
        "'' AS airport",
        "start",
        "end",
        "1 AS destinations",
    )


def _count_connections(flights_df: DataFrame) -> DataFrame:
    """Count the departures in each arrival's connection window, excluding flights back to its origin."""
    flights_df = flights_df.selectExpr(
        "*",
        f"departs - {MAX_CONNECTION_MICROS} AS start",
        f"departs - {MIN_CONNECTION_MICROS} + 1 AS end",
    )
    departures_df = _explode_scopes(
        flights_df,
        "origin_airport",
        "destination_airport",
        "flight_number",
        "start",
        "end",
        "1 AS departures",
    )
    intervals_df = departures_df.unionByName(
        _build_destination_intervals(flights_df), allowMissingColumns=True
    )
    arrivals_df = _explode_scopes(
        flights_df,
        "destination_airport",
        "origin_airport",
        *FLIGHT_KEY,
        "arrives AS at",
    )
    signed_departures = "IF(one_airport, -departures, departures)"
    return (
        sum_covering_intervals(
            arrivals_df, intervals_df, _SCOPE_COLUMNS, ["departures", "destinations"]
        )
        .groupBy(FLIGHT_KEY)
        .agg(
            F.expr(f"sum({signed_departures}) FILTER (WHERE NOT one_airline)").alias(
                "connections"
            ),
            F.expr(f"sum({signed_departures}) FILTER (WHERE one_airline)").alias(
                "same_airline"
            ),
            F.expr(
                "sum(destinations) - count_if(one_airport AND NOT one_airline AND departures > 0)"
            ).alias("destinations"),
        )
    )


def _find_next_onward_departures(flights_df: DataFrame) -> DataFrame:
    """Return each arrival's wait until the first feasible departure, excluding flights back to its origin.

    A reverse chronological scan only needs to track the next departure and the next one to a different airport.
    """
    events_df = flights_df.selectExpr(
        *FLIGHT_KEY,
        "arrives",
        f"""stack(2,
            origin_airport, -departs, false, destination_airport,
            destination_airport, -arrives - {MIN_CONNECTION_MICROS}, true, origin_airport
        ) AS (hub, backwards, is_arrival, far_end)""",
    )
    ordered_events = (
        build_ordered_groups(
            events_df, ["hub"], ["backwards", "is_arrival", *FLIGHT_KEY]
        )
        .with_previous(
            "next",
            F.expr("IF(is_arrival, NULL, struct(-backwards AS departs, far_end))"),
        )
        .with_previous(
            "next_elsewhere",
            F.expr(
                "IF(NOT is_arrival AND next.far_end != far_end, next.departs, NULL)"
            ),
        )
    )
    return ordered_events.rows.filter("is_arrival").selectExpr(
        *FLIGHT_KEY,
        "hub",
        "IF(next.far_end != far_end, next.departs, next_elsewhere) - arrives AS wait",
    )


def hub_connections(tables: Tables) -> DataFrame:
    """Count departures 45 to 240 minutes after each arrival and find the shortest wait, excluding return flights."""
    flights_df = join_flights_to_routes(tables).filter(is_operated())
    flights_df = flights_df.withColumns(
        {
            "departs": F.unix_micros("departure_time"),
            "arrives": F.unix_micros("arrival_time"),
        }
    )
    return (
        _count_connections(flights_df)
        .join(_find_next_onward_departures(flights_df), FLIGHT_KEY)
        .selectExpr(
            *FLIGHT_KEY,
            "hub AS hub_airport",
            "connections",
            "same_airline",
            "destinations",
            f"IF(connections > 0, int(wait div {MINUTE_MICROS}), NULL) AS min_wait_minutes",
        )
    )
