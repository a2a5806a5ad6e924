"""Detect duplicate seat assignments."""

from pyspark.sql import DataFrame

from skyledger.model import FLIGHT_KEY, Tables
from skyledger.operators.key_filter import apply_bloom_filter
from skyledger.operators.ordered import build_ordered_groups
from skyledger.operators.sales import get_active_tickets
from skyledger.sources.scratch import materialize


def seat_conflicts(tables: Tables) -> DataFrame:
    """Return active tickets assigned the same seat on a flight, ranked by booking time."""
    seat_key = [*FLIGHT_KEY, "seat_number"]
    sort_columns = ["booked_at", "ticket_number"]
    tickets_df = get_active_tickets(tables).select(*seat_key, *sort_columns)
    # Count first so that only the few duplicated seats need to be sorted.
    duplicate_seats_df = materialize(
        tickets_df.groupBy(seat_key).count().filter("count > 1")
    )
    tickets_by_seat = build_ordered_groups(
        materialize(apply_bloom_filter(tickets_df, duplicate_seats_df, seat_key)),
        seat_key,
        sort_columns,
    )
    conflicts_df = tickets_by_seat.with_rank_and_size(
        "claim_rank", "holders"
    ).rows.filter("holders > 1")
    return conflicts_df.selectExpr(
        "ticket_number", *seat_key, "holders", "int(claim_rank) AS claim_rank"
    )
