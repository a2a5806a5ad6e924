"""Test streaming jobs over twenty or more micro-batches, restarting from the checkpoint after each batch."""

from datetime import date

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from skyledger.model.warehouse import DIMENSIONS, FACT_TICKET_SALES
from skyledger.plans.setup import bootstrap_store
from skyledger.sources.feed import LINE_ORDER, read_feed
from skyledger.sources.store import Snapshot, TableStore
from skyledger.sources.tables import STORED_AS_OF, read_stored_tables
from skyledger.streaming import bookings, flights, matching, sql, tickets
from skyledger.streaming.replay import replay, batch_by_hash
from skyledger.warehouse.load import load_warehouse
from tests.comparing import assert_matches_sql, collect_sorted_rows

NUM_BATCHES = 20


def batch_in_order(*columns: str | Column) -> Column:
    return F.ntile(NUM_BATCHES).over(Window.orderBy(*columns))


def get_final_snapshot(store: TableStore) -> Snapshot:
    assert store.latest().note["batch_id"] >= NUM_BATCHES - 1
    return store.latest()


def test_booking_sessions_match_reference_sql(spark, awkward_dir, store):
    bookings_df = read_stored_tables(spark, awkward_dir)["booking"]
    replay(
        bookings_df,
        batch_by_hash("booking_ref", NUM_BATCHES),
        lambda stream_df: bookings.group_into_sessions(stream_df, store),
    )
    assert_matches_sql(
        bookings.get_current_sessions(get_final_snapshot(store)),
        sql.STREAM_BOOKING_SESSIONS,
        awkward_dir,
    )


def test_ticket_matching_with_four_batches_per_delivery(spark, awkward_dir, store):
    batch_no = F.day("delivery_date") * 4 + batch_by_hash("line_id", 4)
    replay(
        read_feed(spark, awkward_dir),
        batch_no,
        lambda stream_df: matching.match_tickets(stream_df, store),
    )
    assert_matches_sql(
        matching.build_match_report(get_final_snapshot(store)),
        sql.STREAM_TICKET_BOOKING_MATCH,
        awkward_dir,
    )
    assert set(
        collect_sorted_rows(store.latest()["recent_lines"], "delivery_date")
    ) == {(date(2026, 6, 20),)}


def test_flight_alerts_match_reference_sql(spark, awkward_dir, store):
    feed_df = read_feed(spark, awkward_dir).filter("table_name = 'flight'")
    bootstrap_store(store, awkward_dir, ["flight"])
    replay(
        feed_df,
        batch_in_order(*LINE_ORDER),
        lambda stream_df: flights.alert_on_changes(stream_df, store),
    )
    assert_matches_sql(
        get_final_snapshot(store)["flight_alerts"],
        sql.STREAM_FLIGHT_STATUS_CHANGES,
        awkward_dir,
    )


def test_ticket_upsert_handles_out_of_order_records(spark, awkward_dir, store):
    feed_df = read_feed(spark, awkward_dir).filter("table_name = 'ticket'")
    bootstrap_store(store, awkward_dir, ["ticket"])
    replay(
        feed_df,
        batch_in_order(F.xxhash64("line_id")),
        lambda stream_df: tickets.upsert_tickets(stream_df, store),
    )
    assert_matches_sql(
        tickets.tickets_with_last_line(get_final_snapshot(store)),
        sql.STREAM_TICKET_UPSERT,
        awkward_dir,
    )


def test_streamed_sales_have_unique_keys_and_match_batch_load_totals(
    spark, awkward_dir, store
):
    source = read_stored_tables(spark, awkward_dir)
    batch_no = batch_in_order(F.xxhash64("ticket_number"))
    load_warehouse(source, store, STORED_AS_OF, DIMENSIONS)
    replay(
        source["ticket"],
        batch_no,
        lambda stream_df: tickets.append_sales(stream_df, source, store, STORED_AS_OF),
    )
    totals_df = tickets.aggregate_sales_by_airline_and_month(get_final_snapshot(store))
    assert_matches_sql(totals_df, sql.STREAM_SALES_FACT, awkward_dir)
    keys = collect_sorted_rows(
        store.latest()[FACT_TICKET_SALES.name], FACT_TICKET_SALES.generated_key
    )
    assert len(set(keys)) == len(keys)
