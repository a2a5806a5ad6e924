"""Entry points for running the commercial analytics queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import bundles, capacity, estimates, passengers, payments
from skyledger.sources.store import create_scratch_store
from skyledger.sources.tables import read_stored_tables


def booking_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings whose total does not match their ticket prices, and paid bookings with no tickets."""
    return payments.booking_amount_mismatches(read_stored_tables(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate booking amounts by month, currency, payment method and payment status."""
    return payments.payment_mix(read_stored_tables(spark, data_dir))


def unflown_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value of tickets sold but not yet flown at each month end."""
    return payments.unflown_revenue(read_stored_tables(spark, data_dir))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split reported revenue into secure, pending, unpaid and cancelled-flight categories."""
    return payments.revenue_at_risk(read_stored_tables(spark, data_dir))


def duplicate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passports with multiple bookings for the same flight."""
    return payments.duplicate_bookings(read_stored_tables(spark, data_dir))


def route_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute capacity, traffic and revenue per passenger-kilometre by route and year."""
    return capacity.route_yield(read_stored_tables(spark, data_dir))


def cabin_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load factor for each flight and cabin."""
    return capacity.cabin_load_factor(read_stored_tables(spark, data_dir))


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative sales by days before departure for each route and cabin."""
    return capacity.booking_curve(read_stored_tables(spark, data_dir))


def passenger_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly passenger retention by first-booking cohort."""
    return passengers.passenger_cohorts(read_stored_tables(spark, data_dir))


def passenger_rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 365-day passenger spend as of each paid booking."""
    return passengers.passenger_rolling_spend(read_stored_tables(spark, data_dir))


def passenger_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each passenger decile's share of total spend, per currency."""
    return passengers.passenger_value_deciles(read_stored_tables(spark, data_dir))


def passenger_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster passenger records that likely belong to the same person under different passports."""
    return passengers.passenger_identity_clusters(read_stored_tables(spark, data_dir))


def service_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for services frequently purchased together."""
    return bundles.service_bundles(read_stored_tables(spark, data_dir))


def approx_distinct_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store passport sketches by airline and month, then merge them to estimate distinct passenger counts."""
    table = estimates.PASSENGER_SKETCHES
    draft = create_scratch_store(spark, "sketches").draft()
    draft.append(
        table, estimates.build_passenger_sketches(read_stored_tables(spark, data_dir))
    )
    return estimates.estimate_distinct_passengers(
        draft.publish(job="sketches")[table.name]
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare quantiles by route and cabin."""
    return estimates.fare_quantiles(read_stored_tables(spark, data_dir))


def approx_frequent_bookers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with a large estimated share of all bookings."""
    return estimates.frequent_bookers(read_stored_tables(spark, data_dir))
