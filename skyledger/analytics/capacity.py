"""Capacity analytics: route yield, load factors and booking curves."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import (
    is_operated,
    lead_days,
    ratio,
    rollup_sales_totals,
    sum_amount,
)
from skyledger.model import FLIGHT_KEY, Tables
from skyledger.model.operational import CABINS
from skyledger.operators.sales import (
    join_tickets_to_bookings,
    flights_with_sales,
    join_flights_to_routes,
    aggregate_sales_by_flight,
)

# Days before departure at which the booking curve is evaluated.
BOOKING_CURVE_DAYS = (0, 1, 3, 7, 14, 30, 60, 90, 180)


def route_yield(tables: Tables) -> DataFrame:
    """Compute capacity, traffic and revenue per passenger-kilometre by route and year, excluding cancelled flights."""
    flights = (
        join_flights_to_routes(tables)
        .filter(is_operated())
        .join(tables["aircraft"], "tail_number")
    )
    distance = F.col("distance_km").cast("bigint")
    return (
        flights_with_sales(flights, join_tickets_to_bookings(tables))
        .groupBy("route_code", F.year("scheduled_date").alias("year"))
        .agg(
            F.count("*").alias("flights"),
            F.sum(distance * F.col("total_seats")).alias("seat_km"),
            F.sum(distance * F.col("tickets_sold")).alias("passenger_km"),
            sum_amount("total_revenue").alias("total_revenue"),
        )
        .withColumn("load_factor", ratio("passenger_km", "seat_km"))
        .withColumn("revenue_per_km", ratio("total_revenue", "passenger_km"))
    )


def cabin_load_factor(tables: Tables) -> DataFrame:
    """Compute the load factor and oversold count for each flight and cabin with seats or active tickets."""
    cabin_seats = ", ".join(
        f"'{cabin}', int({cabin.lower()}_seats)" for cabin in CABINS
    )
    cabins = (
        tables["flight"]
        .join(tables["aircraft"], "tail_number")
        .selectExpr(
            *FLIGHT_KEY, f"stack({len(CABINS)}, {cabin_seats}) AS (cabin_class, seats)"
        )
    )
    return (
        cabins.join(
            aggregate_sales_by_flight(join_tickets_to_bookings(tables), "cabin_class"),
            [*FLIGHT_KEY, "cabin_class"],
            "left",
        )
        .select(
            *FLIGHT_KEY,
            "cabin_class",
            "seats",
            F.zeroifnull("tickets_sold").alias("tickets_sold"),
        )
        .filter("seats > 0 OR tickets_sold > 0")
        .withColumn("load_factor", ratio("tickets_sold", "seats"))
        .withColumn("oversold", F.expr("greatest(tickets_sold - seats, 0)"))
    )


def booking_curve(tables: Tables) -> DataFrame:
    """Compute cumulative active ticket sales by route and cabin at each lead time in ``BOOKING_CURVE_DAYS``.

    Tickets are pre-aggregated by the largest lead-time threshold they meet, so only the aggregates are exploded.
    """
    lead_time = F.col("lead")
    lead_bucket = F.coalesce(
        *(F.when(lead_time >= days, days) for days in reversed(BOOKING_CURVE_DAYS))
    )
    tickets = (
        join_tickets_to_bookings(tables)
        .withColumn("lead", lead_days())
        .withColumn("band", lead_bucket)
    )
    sales_by_bucket = (
        aggregate_sales_by_flight(tickets, "cabin_class", "band")
        .join(tables["flight"], FLIGHT_KEY)
        .groupBy("route_code", "cabin_class", "band")
        .agg(*rollup_sales_totals())
    )
    is_sold_by_cutoff = F.col("band") >= F.col("days_before")
    total_sold = F.max("tickets_booked").over(
        Window.partitionBy("route_code", "cabin_class")
    )
    return (
        sales_by_bucket.withColumn(
            "days_before", F.explode(F.lit(list(BOOKING_CURVE_DAYS)))
        )
        .groupBy("route_code", "cabin_class", "days_before")
        .agg(
            F.sum(F.when(is_sold_by_cutoff, F.col("tickets_sold")).otherwise(0)).alias(
                "tickets_booked"
            ),
            sum_amount("total_revenue", is_sold_by_cutoff).alias("revenue_booked"),
        )
        .withColumn("share_booked", ratio("tickets_booked", total_sold))
    )
