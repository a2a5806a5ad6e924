"""Audit of ticket status transitions across deliveries. Upserts apply any valid line, even a stale one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.model.operational import TICKET, TICKET_STATUSES
from skyledger.operators.ordered import build_ordered_groups
from skyledger.sources.feed import LINE_ORDER, get_valid_lines


def _status_rank(status_col: str) -> Column:
    return F.array_position(F.lit(list(TICKET_STATUSES)), F.col(status_col))


def count_status_transitions(stored_tickets: DataFrame, feed: DataFrame) -> DataFrame:
    """Count valid ticket lines per delivery and status transition. ``old_status`` is null for new tickets.

    Statuses progress from ISSUED to a terminal status, USED or CANCELLED. A line flagged ``is_backwards`` is most
    likely a redelivered stale row.
    """
    valid_lines = get_valid_lines(feed, TICKET).select(
        *LINE_ORDER, "ticket_number", F.col("ticket_status").alias("new_status")
    )
    ordered_groups = build_ordered_groups(
        valid_lines, ["ticket_number"], LINE_ORDER
    ).with_previous("sent_before", F.col("new_status"))
    old_status = F.coalesce("sent_before", "ticket_status").alias("old_status")
    exits_terminal_status = F.expr(
        "old_status IN ('USED', 'CANCELLED') AND new_status != old_status"
    )
    is_backwards = F.coalesce(
        exits_terminal_status
        | (_status_rank("new_status") < _status_rank("old_status")),
        F.lit(False),
    )
    return (
        ordered_groups.rows.join(stored_tickets, "ticket_number", "left")
        .groupBy("delivery_date", old_status, "new_status")
        .agg(F.count("*").alias("lines"))
        .withColumn("is_backwards", is_backwards)
    )
