"""Entry points that run the flight operations and network analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.network import connections, journeys, paths, rotations, seats, traffic
from skyledger.sources.tables import read_stored_tables


def seat_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active tickets assigned the same seat on a flight, ranked by booking time."""
    return seats.seat_conflicts(read_stored_tables(spark, data_dir))


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's ground time between flights, flagging overlapping flights and airport mismatches."""
    return rotations.aircraft_turnarounds(read_stored_tables(spark, data_dir))


def delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace propagated delays back to their root flight."""
    return rotations.delay_chains(read_stored_tables(spark, data_dir))


def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's airborne time, without double-counting overlapping flights."""
    return rotations.fleet_utilization(read_stored_tables(spark, data_dir))


def hub_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feasible onward connections for each arriving flight."""
    return connections.hub_connections(read_stored_tables(spark, data_dir))


def airport_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aircraft movements and passenger counts per airport and local hour of day."""
    return traffic.airport_hourly_traffic(read_stored_tables(spark, data_dir))


def passenger_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return origin-destination demand, with connecting flights grouped into journeys."""
    return journeys.passenger_journeys(read_stored_tables(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count booked connections missed due to delay or cancellation, per transfer airport and month."""
    return journeys.missed_connections(read_stored_tables(spark, data_dir))


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by their centrality in the passenger flow network."""
    return traffic.airport_importance(read_stored_tables(spark, data_dir))


def shortest_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum leg count and shortest distance for each connected airport pair."""
    return paths.shortest_route_distances(read_stored_tables(spark, data_dir))


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest arrival per day and airport pair, over any number of connections."""
    return paths.earliest_arrivals(read_stored_tables(spark, data_dir))
