"""Entry points that run the data quality checks and audits on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.quality import integrity, lines, profile, reconciliation, transitions
from skyledger.sources.feed import merge_feed_into_tables, read_feed
from skyledger.sources.tables import STORED_AS_OF, read_stored_tables
from skyledger.warehouse.trial import run_initial_load
from skyledger.warehouse.views import build_warehouse_views


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed feed lines and fields that do not match their data type."""
    return lines.find_type_faults(read_feed(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing values in the required columns of feed lines."""
    return lines.find_missing_values(read_feed(spark, data_dir))


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed lines that violate a range, allowed-values or cross-column rule."""
    return lines.find_row_rule_violations(read_feed(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys within each feed file."""
    return lines.find_duplicate_primary_keys(read_feed(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that would violate a unique constraint once all deliveries are merged."""
    return integrity.shared_unique_values(
        merge_feed_into_tables(
            read_stored_tables(spark, data_dir), read_feed(spark, data_dir)
        )
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows whose foreign key has no matching parent row."""
    return integrity.orphans(read_stored_tables(spark, data_dir))


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count, range and most frequent value of every stored column."""
    return profile.profile_with_bounded_tasks(
        spark, lambda session: read_stored_tables(session, data_dir)
    )


def late_parent_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving and missing parents of bookings, tickets and services, including the arrival lag."""
    return integrity.summarize_parent_arrivals(
        read_stored_tables(spark, data_dir), read_feed(spark, data_dir), STORED_AS_OF
    )


def dropped_ticket_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ticket dropped by the warehouse load, with the reason."""
    stored_tables = read_stored_tables(spark, data_dir)
    return reconciliation.find_dropped_tickets(
        stored_tables, build_warehouse_views(stored_tables, STORED_AS_OF)
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flight and sales fact tables and reconcile both with the source by month."""
    warehouse = run_initial_load(
        spark, data_dir, "fact_ticket_sales", "fact_flight_performance"
    )
    return reconciliation.reconcile_monthly_sales(
        read_stored_tables(spark, data_dir), warehouse
    )


def stale_ticket_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales facts built from the stored tables that later deliveries have made stale."""
    stored_tables = read_stored_tables(spark, data_dir)
    merged_tables = merge_feed_into_tables(stored_tables, read_feed(spark, data_dir))
    return reconciliation.find_stale_sales(
        merged_tables, build_warehouse_views(stored_tables, STORED_AS_OF)
    )


def stale_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension attributes, parent references and passenger details that later deliveries have made stale."""
    stored_tables = read_stored_tables(spark, data_dir)
    merged_tables = merge_feed_into_tables(stored_tables, read_feed(spark, data_dir))
    return reconciliation.find_stale_members(
        merged_tables, build_warehouse_views(stored_tables, STORED_AS_OF)
    )


def delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a data quality scorecard with line counts by error type for each feed file."""
    return lines.build_file_scorecard(read_feed(spark, data_dir))


def ticket_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticket status transitions per delivery and flag backward transitions."""
    return transitions.count_status_transitions(
        read_stored_tables(spark, data_dir)["ticket"], read_feed(spark, data_dir)
    )
