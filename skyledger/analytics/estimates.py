"""Approximate aggregations using sketches whose size is independent of the input row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import month_start
from skyledger.model import FLIGHT_KEY, Tables
from skyledger.model.table import unconstrained_table
from skyledger.operators.sales import get_active_tickets
from skyledger.operators.skew import estimate_frequent_values

PASSENGER_SKETCHES = unconstrained_table(
    "passenger_sketches",
    airline_code="string",
    flight_month="date",
    bookings="bigint",
    passports="binary",
)

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Limits the quantile rank error to 1/1000 of the group size.
_PERCENTILE_ACCURACY = 1000


def build_passenger_sketches(tables: Tables) -> DataFrame:
    """Count bookings and build a HyperLogLog sketch of passport numbers for each airline and flight month."""
    bookings = tables["booking"].join(tables["flight"], FLIGHT_KEY)
    return bookings.groupBy(
        "airline_code", month_start("scheduled_date").alias("flight_month")
    ).agg(
        F.count("*").alias("bookings"),
        F.hll_sketch_agg(F.xxhash64("passenger_passport"), _HLL_LG_CONFIG_K).alias(
            "passports"
        ),
    )


def estimate_distinct_passengers(sketches: DataFrame) -> DataFrame:
    """Merge sketches into booking totals and approximate distinct passenger counts, cubed by airline and month.

    Sketches from separate loads can be appended to the same table without double-counting passports.
    """
    return sketches.cube("airline_code", "flight_month").agg(
        F.sum("bookings").alias("bookings"),
        F.hll_sketch_estimate(F.hll_union_agg("passports")).alias("passengers"),
    )


def fare_quantiles(
    tables: Tables, percentiles: tuple[int, ...] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute the exact min/max and approximate quantiles of active ticket prices by route and cabin."""
    tickets = get_active_tickets(tables).join(tables["flight"], FLIGHT_KEY)
    fare_stats = tickets.groupBy("route_code", "cabin_class").agg(
        F.count("*").alias("tickets"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.percentile_approx(
            "price", [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_columns = {
        f"p{pct}": fare_stats.quantiles[index] for index, pct in enumerate(percentiles)
    }
    return fare_stats.withColumns(quantile_columns).drop("quantiles")


def frequent_bookers(tables: Tables, min_share: float = 0.002) -> DataFrame:
    """Find passports with an estimated booking share of at least ``min_share``, without shuffling the bookings."""
    frequent_passports = estimate_frequent_values(
        tables["booking"], "passenger_passport", min_share
    )
    return frequent_passports.toDF(
        "passenger_passport", "estimated_bookings", "total_bookings"
    )
