"""Match ticket lines to booking lines delivered within a week of them.

The last week of lines is kept in a table rather than in stream-stream join state. This lets a skewed booking key
be split across tasks, and tickets that are still pending a match can be queried at any time.
Lines are written once, partitioned by delivery date, and a partition is detached when it leaves the match window.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.model import Tables
from skyledger.model.operational import BOOKING, TICKET
from skyledger.model.table import unconstrained_table
from skyledger.operators.key_filter import apply_bloom_filter
from skyledger.operators.merge import conform_to_schema, union_all, filter_new_rows
from skyledger.sources.feed import get_valid_lines
from skyledger.sources.store import Draft, TableStore
from skyledger.streaming.sink import write_stream_to_store

MAX_LAG_DAYS = 7

MATCHES = unconstrained_table(
    "ticket_matches",
    ticket_line_id="bigint",
    booking_line_id="bigint",
    ticket_number="string",
    booking_ref="string",
    payment_status="string",
    lag_days="int",
)
UNMATCHED = unconstrained_table(
    "unmatched_tickets", line_id="bigint", ticket_number="string", booking_ref="string"
)
# Ticket lines have a ticket_number; booking lines have a payment_status.
RECENT_LINES = unconstrained_table(
    "recent_lines",
    line_id="bigint",
    delivery_date="date",
    booking_ref="string",
    ticket_number="string",
    payment_status="string",
)
TABLES = (MATCHES, UNMATCHED, RECENT_LINES)


def _join_within_lag(ticket_lines: DataFrame, booking_lines: DataFrame) -> DataFrame:
    tickets = ticket_lines.filter("ticket_number IS NOT NULL").selectExpr(
        "booking_ref",
        "line_id AS ticket_line_id",
        "ticket_number",
        "delivery_date AS ticket_date",
    )
    bookings = booking_lines.filter("ticket_number IS NULL").selectExpr(
        "booking_ref", "line_id AS booking_line_id", "payment_status", "delivery_date"
    )
    pairs = tickets.join(bookings, "booking_ref").withColumn(
        "lag_days", F.datediff("delivery_date", "ticket_date")
    )
    return pairs.filter(f"abs(lag_days) <= {MAX_LAG_DAYS}")


def _find_unmatched_tickets(lines: DataFrame, tables: Tables) -> DataFrame:
    tickets = lines.filter("ticket_number IS NOT NULL").select(UNMATCHED.columns)
    matched_ids = tables[MATCHES.name].selectExpr("ticket_line_id AS line_id")
    return filter_new_rows(
        tickets,
        apply_bloom_filter(matched_ids, tickets, ["line_id"]).distinct(),
        ["line_id"],
    )


def _parse_delivery_date(partition_path: str) -> date:
    return date.fromisoformat(partition_path.rpartition("=")[2])


def _apply_batch(feed: DataFrame, draft: Draft) -> None:
    draft.create(*TABLES)
    store = draft.store
    existing_paths = draft.files[RECENT_LINES.name].folders
    lines = union_all(
        conform_to_schema(get_valid_lines(feed, table), RECENT_LINES)
        for table in (TICKET, BOOKING)
    )
    new_paths = list(
        store.write_split(RECENT_LINES.name, lines, lines.delivery_date).values()
    )
    if not new_paths:
        return
    if existing_paths and min(map(_parse_delivery_date, new_paths)) < max(
        map(_parse_delivery_date, existing_paths)
    ):
        raise ValueError(
            "deliveries must arrive in date order, or their partners may already have been let go"
        )

    new_lines = store.read_folders(RECENT_LINES.schema, new_paths)
    old_lines = apply_bloom_filter(draft[RECENT_LINES.name], new_lines, ["booking_ref"])
    draft.append(
        MATCHES,
        _join_within_lag(new_lines, new_lines.union(old_lines)).union(
            _join_within_lag(old_lines, new_lines)
        ),
    )
    for path in new_paths:
        draft.attach_rows(RECENT_LINES, path)

    cutoff_date = max(map(_parse_delivery_date, new_paths)) - timedelta(
        days=MAX_LAG_DAYS
    )
    if expired_paths := [
        path
        for path in (*existing_paths, *new_paths)
        if _parse_delivery_date(path) < cutoff_date
    ]:
        draft.append(
            UNMATCHED,
            _find_unmatched_tickets(
                store.read_folders(RECENT_LINES.schema, expired_paths), draft
            ),
        )
        draft.detach_rows(RECENT_LINES, expired_paths)


def match_tickets(feed: DataFrame, store: TableStore) -> DataStreamWriter:
    """Write each ticket-booking match once, and record ticket lines whose match window expires without a match."""
    return write_stream_to_store(feed, store, "ticket_matching", _apply_batch)


def build_match_report(tables: Tables) -> DataFrame:
    """Return all matches so far, plus one row with null booking columns for each unmatched ticket line."""
    pending = _find_unmatched_tickets(tables[RECENT_LINES.name], tables)
    unmatched = (
        tables[UNMATCHED.name]
        .union(pending)
        .withColumnRenamed("line_id", "ticket_line_id")
    )
    return tables[MATCHES.name].union(conform_to_schema(unmatched, MATCHES))
