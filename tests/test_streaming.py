"""Tests for streaming jobs: failure recovery, and late or out-of-order arrival of synthetic rows."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skyledger.model.warehouse import DIMENSIONS
from skyledger.plans.setup import bootstrap_store
from skyledger.sources.feed import read_feed
from skyledger.sources.store import Draft
from skyledger.sources.tables import read_stored_tables
from skyledger.streaming import bookings, flights, matching, sql, tickets
from skyledger.streaming.replay import batch_by_delivery_date, replay, batch_by_hash
from skyledger.warehouse.load import load_warehouse
from tests.building import (
    DAY,
    parse_utc,
    make_csv_line,
    make_feed_df,
    make_table_dfs,
    make_single_sale,
    make_row,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def crashing(monkeypatch):
    """Wrap a job so that each micro-batch fails once before publishing and once after, then succeeds."""
    original_publish = Draft.publish

    def fail_before_publish(draft, **metadata):
        raise OSError("made-up failure before publishing")

    def fail_after_publish(draft, **metadata):
        original_publish(draft, **metadata)
        raise OSError("made-up failure after publishing")

    def inject_failures(job):
        def run_with_failures(stream_df):
            for failing_publish in (fail_before_publish, fail_after_publish):
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="made-up failure"
                ):
                    patch.setattr(Draft, "publish", failing_publish)
                    job(stream_df).trigger(availableNow=True).start().awaitTermination()
            return job(stream_df)

        return run_with_failures

    return inject_failures


def test_window_totals_recover_from_failures(spark, awkward_dir, store, crashing):
    bookings_df = read_stored_tables(spark, awkward_dir)["booking"]
    replay(
        bookings_df,
        batch_by_hash("booking_ref", 2),
        crashing(lambda stream_df: bookings.total_weekly(stream_df, store)),
    )
    assert_matches_sql(
        store.latest()["weekly_bookings"], sql.STREAM_WEEKLY_BOOKINGS, awkward_dir
    )


def test_sessions_recover_from_failures(spark, awkward_dir, store, crashing):
    bookings_df = read_stored_tables(spark, awkward_dir)["booking"]
    replay(
        bookings_df,
        batch_by_hash("booking_ref", 2),
        crashing(lambda stream_df: bookings.group_into_sessions(stream_df, store)),
    )
    assert_matches_sql(
        bookings.get_current_sessions(store.latest()),
        sql.STREAM_BOOKING_SESSIONS,
        awkward_dir,
    )


def test_alerts_recover_from_failures(spark, awkward_dir, store, crashing):
    feed_df = read_feed(spark, awkward_dir)
    bootstrap_store(store, awkward_dir, ["flight"])
    replay(
        feed_df,
        batch_by_delivery_date(feed_df, 2),
        crashing(lambda stream_df: flights.alert_on_changes(stream_df, store)),
    )
    assert_matches_sql(
        store.latest()["flight_alerts"], sql.STREAM_FLIGHT_STATUS_CHANGES, awkward_dir
    )


def test_sales_fact_loads_tickets_exactly_once_despite_failures_and_duplicates(
    spark, store, crashing
):
    source = make_table_dfs(spark, make_single_sale())
    load_warehouse(source, store, DAY, DIMENSIONS)
    incoming_rows = [
        make_row("ticket", ticket_number=f"T{number}", baggage_kg=batch_id)
        for number, batch_id in ((1, 0), (1, 0), (1, 1), (2, 1))
    ]
    tickets_df = make_table_dfs(spark, {"ticket": incoming_rows})["ticket"]
    replay(
        tickets_df,
        F.col("baggage_kg"),
        crashing(lambda stream_df: tickets.append_sales(stream_df, source, store, DAY)),
    )
    (first_id, *_), (second_id, *_) = fact_rows = collect_sorted_rows(
        store.latest()["fact_ticket_sales"],
        "ticket_sales_id",
        "ticket_number",
        "baggage_kg",
    )
    assert (
        fact_rows == [(first_id, "T1", 0), (second_id, "T2", 1)]
        and first_id != second_id
    )


def test_matching_rejects_out_of_order_deliveries(spark, store):
    feed_df = make_feed_df(
        spark,
        [(date(2026, 6, day), "ticket", make_csv_line("ticket")) for day in (2, 20)],
    )
    with pytest.raises(StreamingQueryException, match="date order"):
        replay(
            feed_df,
            31 - F.day("delivery_date"),
            lambda stream_df: matching.match_tickets(stream_df, store),
        )


def test_late_arriving_record_does_not_overwrite_newer_record(spark, store):
    lines = [
        (date(2026, 6, day), "ticket", make_csv_line("ticket", price=price))
        for day, price in ((2, 1), (9, 2), (16, "x"))
    ]
    replay(
        make_feed_df(spark, lines),
        31 - F.day("delivery_date"),
        lambda stream_df: tickets.upsert_tickets(stream_df, store),
    )
    assert collect_sorted_rows(store.latest()["ticket"], "price") == [(2,)]
    assert collect_sorted_rows(store.latest()["quarantine"], "faults") == [
        ("bad_value:price",)
    ]


def test_late_arriving_booking_merges_two_sessions(spark, store):
    batch_id_by_time = {"10:00:00": 0, "11:00:00": 0, "11:30:01": 0, "10:30:00": 1}
    rows = [
        make_row(
            "booking", booked_at=parse_utc(f"2026-01-01 {time}"), currency=str(batch_id)
        )
        for time, batch_id in batch_id_by_time.items()
    ]
    bookings_df = make_table_dfs(spark, {"booking": rows})["booking"]
    replay(
        bookings_df,
        F.col("currency").cast("int"),
        lambda stream_df: bookings.group_into_sessions(stream_df, store),
    )
    assert collect_sorted_rows(
        bookings.get_current_sessions(store.latest()),
        "session_start",
        "session_end",
        "bookings",
    ) == [
        (parse_utc("2026-01-01 10:00"), parse_utc("2026-01-01 11:00"), 3),
        (parse_utc("2026-01-01 11:30:01"), parse_utc("2026-01-01 11:30:01"), 1),
    ]
