"""Reachability and shortest paths between airports, over any number of legs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import micros_between
from skyledger.functions.measures import is_operated
from skyledger.model import Tables
from skyledger.network.connections import MIN_CONNECTION_MICROS
from skyledger.operators.graph import find_shortest_paths
from skyledger.operators.sales import join_flights_to_routes
from skyledger.sources.scratch import materialize

_AIRPORT_PAIR_KEY = ["origin_airport", "destination_airport"]


def _extend_paths(
    paths_df: DataFrame, legs_df: DataFrame, *extra_join_keys: str
) -> DataFrame:
    """Join each path to the legs departing from its destination, excluding legs back to its origin."""
    next_legs_df = legs_df.withColumnRenamed("origin_airport", "via")
    joined_df = paths_df.withColumnRenamed("destination_airport", "via").join(
        next_legs_df, ["via", *extra_join_keys]
    )
    return joined_df.filter("origin_airport != destination_airport")


def shortest_route_distances(tables: Tables) -> DataFrame:
    """Return the minimum leg count, shortest distance and direct distance (if any) per connected airport pair."""
    edges_df = (
        tables["route"]
        .filter("distance_km > 0")
        .selectExpr(*_AIRPORT_PAIR_KEY, "int(distance_km) AS direct_km")
    )

    def extend(paths_df: DataFrame) -> DataFrame:
        return _extend_paths(paths_df, edges_df).withColumn(
            "min_km", F.expr("min_km + direct_km")
        )

    shortest_df = find_shortest_paths(
        edges_df.selectExpr(*_AIRPORT_PAIR_KEY, "bigint(direct_km) AS min_km"),
        extend,
        _AIRPORT_PAIR_KEY,
        "min_km",
    )
    return shortest_df.join(edges_df, _AIRPORT_PAIR_KEY, "left").select(
        *_AIRPORT_PAIR_KEY, "min_legs", "min_km", "direct_km"
    )


def earliest_arrivals(tables: Tables) -> DataFrame:
    """Return the earliest arrival and minimum leg count per scheduled date and airport pair.

    Only the earliest arrival at each airport is propagated, since it can make any connection that a later one can.
    Each flight therefore joins to at most one path per origin airport, however many flights arrive at its hub.
    """
    path_key = ["scheduled_date", *_AIRPORT_PAIR_KEY]
    flights_df = join_flights_to_routes(tables).filter(is_operated())
    legs_df = materialize(
        flights_df.groupBy(*path_key, "departure_time").agg(
            F.min("arrival_time").alias("arrival_time")
        )
    )

    def extend(paths_df: DataFrame) -> DataFrame:
        can_connect = (
            micros_between("earliest_arrival", "departure_time")
            >= MIN_CONNECTION_MICROS
        )
        extended_df = _extend_paths(paths_df, legs_df, "scheduled_date").filter(
            can_connect
        )
        return extended_df.withColumn("earliest_arrival", F.col("arrival_time"))

    return find_shortest_paths(
        legs_df.withColumnRenamed("arrival_time", "earliest_arrival"),
        extend,
        path_key,
        "earliest_arrival",
    )
