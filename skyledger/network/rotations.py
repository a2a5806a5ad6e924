"""Analyses of aircraft rotations (each aircraft's sequence of flights). Cancelled flights are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import MINUTE_MICROS, micros_between, floor_to_units
from skyledger.functions.measures import is_delayed, is_operated
from skyledger.model import FLIGHT_KEY, Tables
from skyledger.operators.ordered import build_ordered_groups
from skyledger.operators.sales import join_flights_to_routes

FLIGHT_SORT_COLUMNS = ["departure_time", *FLIGHT_KEY]
MIN_TURNAROUND_MINUTES = 30


def aircraft_turnarounds(tables: Tables) -> DataFrame:
    """Return each flight with its aircraft's previous flight, the scheduled ground time and a continuity status.

    ``link`` is 'first', 'overlap' (departs before the previous flight arrives), 'moved' (departs from an airport
    other than the previous destination) or 'ok'.
    """
    flights_df = join_flights_to_routes(tables).filter(is_operated())
    flights_df = flights_df.select(
        "tail_number",
        *FLIGHT_SORT_COLUMNS,
        "arrival_time",
        "origin_airport",
        "destination_airport",
    )
    flight_struct = F.struct("flight_number", "arrival_time", "destination_airport")
    rotations_df = (
        build_ordered_groups(flights_df, ["tail_number"], FLIGHT_SORT_COLUMNS)
        .with_previous("previous", flight_struct)
        .rows
    )
    ground_minutes = floor_to_units(
        micros_between("previous.arrival_time", "departure_time"), MINUTE_MICROS
    )
    return rotations_df.withColumn("ground_minutes", ground_minutes).selectExpr(
        *FLIGHT_KEY,
        "tail_number",
        "previous.flight_number AS previous_flight_number",
        "ground_minutes",
        """CASE
            WHEN previous IS NULL THEN 'first'
            WHEN ground_minutes < 0 THEN 'overlap'
            WHEN origin_airport != previous.destination_airport THEN 'moved'
            ELSE 'ok'
        END AS link""",
    )


def delay_chains(tables: Tables) -> DataFrame:
    """Return one row per chain of propagated delays, identified by its root flight.

    A delay counts as propagated when the aircraft's previous flight arrived too late for the minimum turnaround.
    """
    operated_df = tables["flight"].filter(is_operated())
    flights_df = operated_df.select(
        "tail_number", *FLIGHT_SORT_COLUMNS, "arrival_time", "delay_minutes"
    )
    previous_delay = F.col("previous.delay_minutes").cast("bigint")
    required_ground_micros = (previous_delay + MIN_TURNAROUND_MINUTES) * MINUTE_MICROS
    scheduled_ground_micros = micros_between("previous.arrival_time", "departure_time")
    is_propagated = (
        is_delayed()
        & (previous_delay > 0)
        & (required_ground_micros > scheduled_ground_micros)
    )
    chained_flights = (
        build_ordered_groups(flights_df, ["tail_number"], FLIGHT_SORT_COLUMNS)
        .with_previous("previous", F.struct("arrival_time", "delay_minutes"))
        .with_run_number("chain", continues=is_propagated)
    )
    return (
        chained_flights.rows.filter(is_delayed())
        .groupBy("tail_number", "chain")
        .agg(
            F.min(F.struct(*FLIGHT_SORT_COLUMNS, "delay_minutes")).alias("root"),
            F.count("*").alias("flights"),
            F.sum("delay_minutes").alias("total_delay"),
        )
        .selectExpr(
            "root.flight_number",
            "root.scheduled_date",
            "tail_number",
            "int(root.delay_minutes) AS root_delay",
            "flights",
            "total_delay",
        )
    )


def fleet_utilization(tables: Tables) -> DataFrame:
    """Return each aircraft's flight count, total scheduled minutes, and airborne minutes with overlaps counted once.

    The totals differ when an aircraft's flights overlap; ``peak_flights`` is the maximum number of concurrent flights.
    """
    flights_df = tables["flight"].filter(is_operated())
    events_df = flights_df.selectExpr(
        "tail_number",
        *FLIGHT_KEY,
        "stack(2, unix_micros(departure_time), 1, unix_micros(arrival_time), -1) AS (at, change)",
    )
    timeline = (
        build_ordered_groups(events_df, ["tail_number"], ["at", "change", *FLIGHT_KEY])
        .with_previous("since", F.col("at"))
        .with_running_sums(airborne=F.col("change"))
    )
    airborne_before = F.col("airborne") - F.col("change")
    elapsed_micros = F.col("at") - F.col("since")
    return timeline.rows.groupBy("tail_number").agg(
        F.count_if(F.col("change") > 0).alias("flights"),
        floor_to_units(F.sum(elapsed_micros * airborne_before), MINUTE_MICROS).alias(
            "scheduled_minutes"
        ),
        floor_to_units(
            F.sum(F.when(airborne_before > 0, elapsed_micros)), MINUTE_MICROS
        ).alias("busy_minutes"),
        F.max("airborne").alias("peak_flights"),
    )
