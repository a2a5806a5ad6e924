"""Warehouse reports on ancillary services. ``price_paid`` is a line total, so it is never multiplied by quantity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import (
    cast_to_total,
    is_active_ticket,
    mean_amount,
    ratio,
    sum_amount,
)
from skyledger.model import Tables
from skyledger.operators.snowflake import (
    get_active_sales,
    with_airline_code,
    with_dimension_attributes,
    with_flight_month,
)


def ancillary_revenue(warehouse: Tables) -> DataFrame:
    """Return service sales, list value and the amount paid on cancelled tickets per flight month and category."""
    purchases = with_dimension_attributes(
        warehouse["fact_ticket_service"],
        warehouse,
        "dim_service",
        "category",
        "base_price",
    )
    statuses = warehouse["fact_ticket_sales"].select("ticket_number", "ticket_status")
    ticket_totals = (
        with_flight_month(purchases.join(statuses, "ticket_number"))
        .groupBy("ticket_number", "ticket_status", "flight_month", "category")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("price_paid").alias("paid"),
            F.sum(F.col("quantity") * F.col("base_price")).alias("listed"),
        )
    )
    return ticket_totals.groupBy("flight_month", "category").agg(
        F.count_if(is_active_ticket()).alias("tickets"),
        F.zeroifnull(F.sum(F.when(is_active_ticket(), F.col("units")))).alias("units"),
        sum_amount("paid", is_active_ticket()).alias("service_revenue"),
        sum_amount("listed", is_active_ticket()).alias("list_value"),
        sum_amount("paid", ~is_active_ticket()).alias("cancelled_amount"),
    )


def service_attach_rate(warehouse: Tables) -> DataFrame:
    """Return the service attach rate, fare revenue and service revenue per airline and cabin.

    The bridge table is aggregated per ticket before the join to avoid double-counting fares.
    """
    service_totals = (
        warehouse["bridge_ticket_service"]
        .groupBy("ticket_number")
        .agg(F.sum("price_paid").alias("paid"))
    )
    totals = (
        get_active_sales(warehouse)
        .join(service_totals, "ticket_number", "left")
        .groupBy("airline_key", "cabin_class")
        .agg(
            F.count("*").alias("tickets_sold"),
            F.count("paid").alias("tickets_with_service"),
            sum_amount("price").alias("fare_revenue"),
            sum_amount("paid").alias("service_revenue"),
        )
    )
    revenue_per_ticket = mean_amount(
        F.col("fare_revenue") + F.col("service_revenue"), F.col("tickets_sold")
    )
    return with_airline_code(totals, warehouse).select(
        "airline_code",
        "cabin_class",
        "tickets_sold",
        "tickets_with_service",
        ratio("tickets_with_service", "tickets_sold").alias("attach_rate"),
        "fare_revenue",
        "service_revenue",
        cast_to_total(revenue_per_ticket).alias("revenue_per_ticket"),
    )
