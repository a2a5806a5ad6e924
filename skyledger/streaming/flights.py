"""Alerts on changes to a flight's status or delay.

Flight state is kept in a table that is initialized from the store's flights and published atomically with
the alerts. Lines are distributed across tasks even when a batch is heavily skewed toward one flight.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.model import FLIGHT_KEY
from skyledger.model.operational import FLIGHT
from skyledger.model.table import unconstrained_table
from skyledger.operators.merge import latest
from skyledger.operators.ordered import build_ordered_groups
from skyledger.sources.feed import LINE_ORDER, get_valid_lines
from skyledger.sources.scratch import materialize
from skyledger.sources.store import Draft, TableStore, read_prefiltered
from skyledger.streaming.sink import write_stream_to_store

FLIGHT_STATE = unconstrained_table(
    "flight_state",
    FLIGHT.key,
    flight_number="string",
    scheduled_date="date",
    status="string",
    delay_minutes="smallint",
)
ALERTS = unconstrained_table(
    "flight_alerts",
    line_id="bigint",
    flight_number="string",
    scheduled_date="date",
    old_status="string",
    new_status="string",
    old_delay="smallint",
    new_delay="smallint",
)


def _apply_batch(feed: DataFrame, draft: Draft) -> None:
    if FLIGHT_STATE.name not in draft and FLIGHT.name in draft:
        draft.append(FLIGHT_STATE, draft[FLIGHT.name])
    draft.create(FLIGHT_STATE)
    state = F.struct("status", "delay_minutes")
    updates = materialize(
        get_valid_lines(feed, FLIGHT).select(*LINE_ORDER, *FLIGHT_STATE.columns)
    )
    prior_state = read_prefiltered(
        draft, FLIGHT_STATE.name, updates, FLIGHT_KEY
    ).select(*FLIGHT_KEY, state.alias("carried"))
    changes = (
        build_ordered_groups(updates, FLIGHT_KEY, LINE_ORDER)
        .with_previous("in_batch", state)
        .rows.filter(~state.eqNullSafe(F.col("in_batch")))
        .join(prior_state, FLIGHT_KEY, "left")
        .withColumn("old", F.coalesce("in_batch", "carried"))
        .filter(~state.eqNullSafe(F.col("old")))
    )
    alerts = changes.selectExpr(
        "line_id",
        *FLIGHT_KEY,
        "old.status AS old_status",
        "status AS new_status",
        "old.delay_minutes AS old_delay",
        "delay_minutes AS new_delay",
    )
    draft.append(ALERTS, alerts)
    draft.upsert(FLIGHT_STATE, latest(updates, FLIGHT_KEY, LINE_ORDER))


def alert_on_changes(feed: DataFrame, store: TableStore) -> DataStreamWriter:
    """Append an alert for every valid flight line that changes its flight's state. Batches must be in line order."""
    return write_stream_to_store(feed, store, "flight_alerts", _apply_batch)
