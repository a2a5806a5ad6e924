"""Airport traffic volumes and centrality in the passenger network."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import HOUR_MICROS, floor_to_units
from skyledger.functions.measures import is_operated
from skyledger.model import Tables
from skyledger.operators.page_rank import page_rank
from skyledger.operators.sales import (
    join_tickets_to_bookings,
    flights_with_sales,
    join_flights_to_routes,
    aggregate_sales_by_route,
)
from skyledger.sources.scratch import materialize

# IANA time zone names that Java omits, mapped to equivalent zones it supports.
_ZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Etc/GMT+10",
    "MST": "Etc/GMT+7",
    "ROC": "Asia/Taipei",
}


def _resolve_iana_zone(spark: SparkSession, zone_name: Column) -> Column:
    """Resolve an exact IANA name to a Java zone ID. Anything else is null, including offsets Spark would accept."""
    zone_ids = spark._jvm.String.join(
        " ", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split()
    zone_ids_sql = ", ".join(
        f"'{zone}'" for zone in sorted(zone_ids) if not zone.startswith("SystemV/")
    )
    aliases = F.create_map(
        *(F.lit(zone) for pair in _ZONE_ALIASES.items() for zone in pair)
    )
    return F.when(
        F.array_contains(F.expr(f"array({zone_ids_sql})"), zone_name), zone_name
    ).otherwise(aliases[zone_name])


def airport_hourly_traffic(tables: Tables) -> DataFrame:
    """Count departures, arrivals and passengers per airport and local hour. Invalid time zones give a null hour."""
    airports = tables["airport"]
    zones = airports.select(
        "iata_code",
        _resolve_iana_zone(airports.sparkSession, airports.timezone).alias("zone"),
    )
    movements = flights_with_sales(
        join_flights_to_routes(tables).filter(is_operated()),
        join_tickets_to_bookings(tables),
    ).selectExpr(
        "tickets_sold",
        """stack(2,
            origin_airport, departure_time, true,
            destination_airport, arrival_time, false
        ) AS (iata_code, instant, is_departure)""",
    )
    local_micros = F.unix_micros(F.from_utc_timestamp("instant", F.col("zone")))
    local_hour = F.pmod(floor_to_units(local_micros, HOUR_MICROS), 24).cast("int")
    return (
        movements.join(zones, "iata_code")
        .groupBy("iata_code", local_hour.alias("local_hour"))
        .agg(
            F.count_if("is_departure").alias("departures"),
            F.count_if(~F.col("is_departure")).alias("arrivals"),
            F.sum("tickets_sold").alias("passengers"),
        )
    )


def airport_importance(tables: Tables) -> DataFrame:
    """Return each airport's outbound and inbound active ticket counts and its ticket-weighted PageRank over routes."""
    route_sales = aggregate_sales_by_route(tables)
    edges = materialize(
        route_sales.selectExpr(
            "origin_airport AS source",
            "destination_airport AS target",
            "tickets_sold AS weight",
        )
    )
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, leaving, arriving)"
    )
    ticket_counts = endpoints.groupBy("node").agg(
        F.sum("leaving").alias("tickets_out"), F.sum("arriving").alias("tickets_in")
    )
    return ticket_counts.join(page_rank(edges), "node").withColumnRenamed(
        "node", "airport_code"
    )
