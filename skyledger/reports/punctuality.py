"""Cancellation and delay metrics from the flight fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import is_delayed, is_operated, ratio
from skyledger.model import Tables
from skyledger.operators.snowflake import with_airline_code, with_flight_month


def airline_punctuality(warehouse: Tables) -> DataFrame:
    """Return cancelled and delayed flight counts, mean and p90 delay, and delayed tickets per airline and month.

    The percentile is exact. It is computed from a histogram of the delay (a smallint), which avoids shuffling all
    of a group's flights to a single task.
    """
    group_cols = ["airline_key", "flight_month"]
    histogram = (
        with_flight_month(warehouse["fact_flight_performance"])
        .groupBy(*group_cols, "delay_minutes")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(~is_operated()).alias("cancelled"),
            F.sum("tickets_sold").alias("tickets"),
        )
    )
    group_window = Window.partitionBy(group_cols)
    reaches_p90 = 10 * F.sum("flights").over(
        group_window.orderBy("delay_minutes")
    ) >= 9 * F.sum("flights").over(group_window)
    delayed_flights = F.sum(F.when(is_delayed(), F.col("flights")).otherwise(0))
    totals = (
        histogram.withColumn("covers_90", reaches_p90)
        .groupBy(group_cols)
        .agg(
            F.sum("flights").alias("flights"),
            F.sum("cancelled").alias("cancelled_flights"),
            delayed_flights.alias("delayed_flights"),
            ratio(
                F.sum(F.col("delay_minutes") * F.col("flights")), delayed_flights
            ).alias("mean_delay"),
            F.min(F.when(F.col("covers_90"), F.col("delay_minutes")))
            .cast("int")
            .alias("p90_delay"),
            F.sum(F.when(is_delayed(), F.col("tickets")).otherwise(0)).alias(
                "delayed_tickets"
            ),
        )
    )
    return with_airline_code(totals, warehouse).select(
        "airline_code", *totals.columns[1:]
    )
