"""Run the streaming jobs against a data directory: each replays a table in batches and returns the written result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.model import Table
from skyledger.model.warehouse import FACT_TICKET_SALES
from skyledger.plans.setup import bootstrap_store, reset_tables
from skyledger.sources.feed import read_feed
from skyledger.sources.store import TableStore, create_scratch_store
from skyledger.sources.tables import STORED_AS_OF, read_stored_tables
from skyledger.streaming import bookings, flights, matching, tickets
from skyledger.streaming.replay import batch_by_delivery_date, replay, batch_by_hash
from skyledger.warehouse.trial import run_initial_load


def _create_output_store(spark: SparkSession, *output_tables: Table) -> TableStore:
    """Create a scratch store with empty output tables, so they are readable even if no rows arrive."""
    return reset_tables(create_scratch_store(spark, "stream"), output_tables).store


def _read_feed_for_tables(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return read_feed(spark, data_dir).filter(F.col("table_name").isin(*names))


def stream_ticket_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of out-of-order CSV lines into the stored ticket table."""
    store = _create_output_store(spark, tickets.TICKET_OFFSETS)
    lines = _read_feed_for_tables(spark, data_dir, "ticket")
    bootstrap_store(store, data_dir, ["ticket"])
    replay(
        lines,
        batch_by_hash("line_id"),
        lambda feed: tickets.upsert_tickets(feed, store),
    )
    return tickets.tickets_with_last_line(store.latest())


def stream_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streaming tickets to the sales fact, then aggregate it by airline and month."""
    source = read_stored_tables(spark, data_dir)
    store = run_initial_load(
        spark, data_dir, *(fk.parent for fk in FACT_TICKET_SALES.foreign_keys)
    ).store
    replay(
        source["ticket"],
        batch_by_hash("ticket_number"),
        lambda stream: tickets.append_sales(stream, source, store, STORED_AS_OF),
    )
    return tickets.aggregate_sales_by_airline_and_month(store.latest())


def stream_weekly_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate booking volume and payment failures over sliding seven-day windows."""
    store = _create_output_store(spark, bookings.WEEKLY_BOOKINGS)
    df = read_stored_tables(spark, data_dir)["booking"]
    replay(
        df,
        batch_by_hash("booking_ref"),
        lambda stream: bookings.total_weekly(stream, store),
    )
    return store.latest()[bookings.WEEKLY_BOOKINGS.name]


def stream_booking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each account's streaming bookings into shopping sessions."""
    store = _create_output_store(spark, bookings.SESSIONS)
    df = read_stored_tables(spark, data_dir)["booking"]
    replay(
        df,
        batch_by_hash("booking_ref"),
        lambda stream: bookings.group_into_sessions(stream, store),
    )
    return bookings.get_current_sessions(store.latest())


def stream_ticket_booking_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ticket lines to booking lines delivered within a week of them, keeping unmatched ticket lines."""
    store = _create_output_store(spark, *matching.TABLES)
    lines = _read_feed_for_tables(spark, data_dir, "ticket", "booking")
    replay(
        lines,
        batch_by_delivery_date(lines),
        lambda feed: matching.match_tickets(feed, store),
    )
    return matching.build_match_report(store.latest())


def stream_flight_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for every streamed line that changes a flight's status or delay."""
    store = _create_output_store(spark, flights.ALERTS)
    lines = _read_feed_for_tables(spark, data_dir, "flight")
    bootstrap_store(store, data_dir, ["flight"])
    replay(
        lines,
        batch_by_delivery_date(lines),
        lambda feed: flights.alert_on_changes(feed, store),
    )
    return store.latest()[flights.ALERTS.name]
