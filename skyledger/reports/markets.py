"""Demand reports based on the warehouse's geography and time dimensions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import from_date_key
from skyledger.functions.measures import (
    is_operated,
    ratio,
    sales_totals,
    rollup_sales_totals,
)
from skyledger.model import Tables
from skyledger.operators.snowflake import (
    get_active_sales,
    with_airline_code,
    with_dimension_attributes,
)


def country_pair_sales(warehouse: Tables) -> DataFrame:
    """Return tickets sold, revenue and passenger kilometres per flight year and country pair.

    ``ticket_share`` is the pair's share of all tickets departing from the origin country in that year.
    """
    year = F.year(from_date_key("time_id")).alias("year")
    route_sales = (
        get_active_sales(warehouse).groupBy("route_key", year).agg(*sales_totals())
    )
    route_sales = with_dimension_attributes(
        route_sales,
        warehouse,
        "dim_route",
        "origin_airport_key",
        "destination_airport_key",
        "distance_km",
    )
    for endpoint in ("origin", "destination"):
        route_sales = with_dimension_attributes(
            route_sales,
            warehouse,
            "dim_airport",
            "city_key",
            key=f"{endpoint}_airport_key",
        )
        route_sales = with_dimension_attributes(
            route_sales, warehouse, "dim_city", "country_key"
        )
        route_sales = with_dimension_attributes(
            route_sales, warehouse, "dim_country", f"country_code AS {endpoint}_country"
        )
        route_sales = route_sales.drop("city_key", "country_key")
    passenger_km = F.sum(F.col("tickets_sold") * F.col("distance_km")).alias(
        "passenger_km"
    )
    origin_ticket_total = F.sum("tickets_sold").over(
        Window.partitionBy("year", "origin_country")
    )
    return (
        route_sales.groupBy("year", "origin_country", "destination_country")
        .agg(F.count("*").alias("routes"), *rollup_sales_totals(), passenger_km)
        .withColumn("ticket_share", ratio("tickets_sold", origin_ticket_total))
    )


def weekday_demand(warehouse: Tables) -> DataFrame:
    """Return seat capacity and sales per airline and day of the week, excluding cancelled flights."""
    weekday_cols = ["day_of_week", "day_name", "is_weekend"]
    flights = warehouse["fact_flight_performance"].filter(is_operated())
    flights = with_dimension_attributes(flights, warehouse, "dim_time", *weekday_cols)
    totals = (
        with_dimension_attributes(flights, warehouse, "dim_aircraft", "total_seats")
        .groupBy("airline_key", *weekday_cols)
        .agg(
            F.count("*").alias("flights"),
            F.sum("total_seats").alias("seats"),
            *rollup_sales_totals(),
        )
        .withColumn("load_factor", ratio("tickets_sold", "seats"))
    )
    return with_airline_code(totals, warehouse).select(
        "airline_code", *totals.columns[1:]
    )
