"""Streaming booking aggregations with ``booked_at`` as event time. Events may be out of order or arbitrarily late."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.dates import MINUTE_MICROS, micros_between, floor_to_units
from skyledger.functions.measures import sum_amount
from skyledger.model import Tables
from skyledger.model.table import MONEY_TOTAL, unconstrained_table
from skyledger.operators.key_filter import apply_bloom_filter
from skyledger.sources.scratch import materialize
from skyledger.sources.store import Draft, Snapshot, TableStore
from skyledger.streaming.sink import write_stream_to_store

SESSION_GAP_MICROS = 30 * MINUTE_MICROS

WEEKLY_BOOKINGS = unconstrained_table(
    "weekly_bookings",
    ("window_start", "currency"),
    window_start="timestamp",
    currency="string",
    bookings="bigint",
    booked_amount=MONEY_TOTAL,
    failed_bookings="bigint",
)
# When a late booking merges a session into an earlier one, the old row remains as a tombstone with zero bookings.
SESSIONS = unconstrained_table(
    "booking_sessions",
    ("passenger_passport", "session_start"),
    passenger_passport="string",
    session_start="timestamp",
    session_end="timestamp",
    bookings="bigint",
    failed_bookings="bigint",
)

_FAILED_BOOKINGS_SQL = "count_if(payment_status = 'FAILED') AS failed_bookings"


def total_weekly(bookings: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain totals per currency over seven-day sliding windows that start at every UTC midnight.

    No watermark is needed to bound the state: it holds one row per day and currency, regardless of volume.
    """
    windows = bookings.groupBy(
        F.window("booked_at", "7 days", "1 day"), "currency"
    ).agg(
        F.count("*").alias("bookings"),
        sum_amount("total_amount").alias("booked_amount"),
        F.expr(_FAILED_BOOKINGS_SQL),
    )
    totals = windows.withColumn("window_start", F.col("window.start"))
    writer = write_stream_to_store(
        totals,
        store,
        "weekly_bookings",
        lambda batch, draft: draft.upsert(WEEKLY_BOOKINGS, batch),
    )
    return writer.outputMode("update")


def get_current_sessions(tables: Tables) -> DataFrame:
    return tables[SESSIONS.name].filter("bookings > 0")


def _aggregate_by_half_hour(bookings: DataFrame) -> DataFrame:
    """Pre-aggregate each account's bookings into half-hour buckets. Bookings in a bucket always share a session."""
    half_hour = floor_to_units(F.unix_micros("booked_at"), SESSION_GAP_MICROS).alias(
        "half_hour"
    )
    return bookings.groupBy("passenger_passport", half_hour).agg(
        F.min("booked_at").alias("session_start"),
        F.max("booked_at").alias("session_end"),
        F.count("*").alias("bookings"),
        F.expr(_FAILED_BOOKINGS_SQL),
    )


def _find_adjacent_sessions(snapshot: Snapshot, new_buckets: DataFrame) -> DataFrame:
    """Return the stored sessions that overlap or are adjacent to a new half-hour bucket for the same account."""
    first, last = (
        floor_to_units(F.unix_micros(col), SESSION_GAP_MICROS)
        for col in ("session_start", "session_end")
    )
    exploded = snapshot.all_writes(SESSIONS.name).withColumn(
        "half_hour", F.explode(F.sequence(first - 1, last + 1))
    )
    matches = apply_bloom_filter(
        exploded, new_buckets, ["passenger_passport", "half_hour"]
    )
    return snapshot.merged(
        SESSIONS.name, lambda df: apply_bloom_filter(df, matches, SESSIONS.key)
    ).filter("bookings > 0")


def compute_session_changes(sessions: DataFrame, new_buckets: DataFrame) -> DataFrame:
    """Return the sessions that new half-hour buckets create or extend, plus tombstones for superseded sessions.

    Each window partition holds only a few rows per new bucket, even for a high-volume account such as an agency.
    """
    intervals = new_buckets.unionByName(sessions, allowMissingColumns=True).withColumn(
        "is_new", F.isnotnull("half_hour")
    )

    window = Window.partitionBy("passenger_passport").orderBy("session_start", "is_new")
    is_within_gap = micros_between("reached", "session_start") <= SESSION_GAP_MICROS
    sessionized = intervals.withColumn(
        "reached",
        F.max("session_end").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    ).withColumn(
        "merged_start",
        F.max(F.when(is_within_gap, None).otherwise(F.col("session_start"))).over(
            window
        ),
    )

    merged = sessionized.groupBy(
        "passenger_passport", F.col("merged_start").alias("session_start")
    ).agg(
        F.max("session_end").alias("session_end"),
        F.sum("bookings").alias("bookings"),
        F.sum("failed_bookings").alias("failed_bookings"),
        F.bool_or("is_new").alias("has_changed"),
    )
    superseded = sessionized.filter("NOT is_new AND session_start != merged_start")
    tombstones = superseded.withColumns(
        {"bookings": F.lit(0), "failed_bookings": F.lit(0)}
    )
    return (
        merged.filter("has_changed")
        .select(SESSIONS.columns)
        .union(tombstones.select(SESSIONS.columns))
    )


def group_into_sessions(bookings: DataFrame, store: TableStore) -> DataStreamWriter:
    """Sessionize each account's bookings. Consecutive bookings at most 30 minutes apart share a session."""

    def apply_batch(batch: DataFrame, draft: Draft) -> None:
        draft.create(SESSIONS)
        new_buckets = materialize(_aggregate_by_half_hour(batch))
        draft.upsert(
            SESSIONS,
            compute_session_changes(
                materialize(_find_adjacent_sessions(draft, new_buckets)), new_buckets
            ),
        )

    return write_stream_to_store(bookings, store, "booking_sessions", apply_batch)
