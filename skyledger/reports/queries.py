"""Entry points that run the reports on a data directory.

The three standard warehouse reports load the sales fact first. The others query the warehouse as views, which
gives the same results without a warehouse load.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.model import Tables
from skyledger.reports import ancillary, currency, markets, punctuality
from skyledger.sources.tables import (
    STORED_AS_OF,
    read_exchange_rates,
    read_stored_tables,
)
from skyledger.warehouse.trial import run_initial_load
from skyledger.warehouse.views import build_warehouse_views


def _build_warehouse_views(
    spark: SparkSession, data_dir: str, *tables_to_materialize: str
) -> Tables:
    return build_warehouse_views(
        read_stored_tables(spark, data_dir), STORED_AS_OF, tables_to_materialize
    )


def revenue_in_one_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active ticket counts and revenue per flight month, converted to euros at each booking date's rate."""
    warehouse = run_initial_load(spark, data_dir, "fact_ticket_sales")
    bookings = read_stored_tables(spark, data_dir)["booking"]
    return currency.monthly_revenue_in_euros(
        warehouse, bookings, read_exchange_rates(spark, data_dir)
    )


def ancillary_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ancillary sales and their list value per month and category."""
    return ancillary.ancillary_revenue(
        _build_warehouse_views(spark, data_dir, "fact_ticket_sales")
    )


def service_attach_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service attach rate, fare revenue and service revenue per airline and cabin."""
    return ancillary.service_attach_rate(
        _build_warehouse_views(spark, data_dir, "fact_ticket_sales")
    )


def airline_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellations, delays and affected tickets per airline and month."""
    return punctuality.airline_punctuality(_build_warehouse_views(spark, data_dir))


def country_pair_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sales per origin and destination country, including domestic routes."""
    return markets.country_pair_sales(_build_warehouse_views(spark, data_dir))


def weekday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seat capacity and sales per airline and day of the week."""
    return markets.weekday_demand(_build_warehouse_views(spark, data_dir))
