"""SCD Type 2 passenger history, versioned on e-mail changes, and point-in-time lookups against it.

An observation is a passenger's attributes on one load date (``valid_from``). There is at most one per passport and
date, so the size of each window partition is bounded by the number of loads.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import utc_date
from skyledger.model.operational import PASSENGER
from skyledger.model.warehouse import (
    DIM_PASSENGER,
    PASSENGER_ATTRIBUTES,
    PASSENGER_HISTORY,
)
from skyledger.operators.merge import latest, filter_new_rows
from skyledger.operators.skew import find_hot_keys, salted_join
from skyledger.sources.feed import get_valid_lines
from skyledger.sources.store import Snapshot, TableStore

_OBSERVATION_COLUMNS = ["passport_number", *PASSENGER_ATTRIBUTES, "valid_from"]


def to_observations(passengers: DataFrame, load_date: date) -> DataFrame:
    return passengers.withColumn("valid_from", F.lit(load_date)).select(
        _OBSERVATION_COLUMNS
    )


def get_feed_observations(feed: DataFrame) -> DataFrame:
    """Return the latest valid feed line per passport and delivery date as an observation."""
    latest_lines = latest(
        get_valid_lines(feed, PASSENGER),
        ["passport_number", "delivery_date"],
        ["line_id"],
    )
    return latest_lines.withColumnRenamed("delivery_date", "valid_from").select(
        _OBSERVATION_COLUMNS
    )


def backfill_passenger_dimension(
    store: TableStore, observations: DataFrame
) -> Snapshot:
    """Backfill ``dim_passenger`` in one pass with the versions that one load per observation date would add.

    Each version is the earliest observation of a passport and e-mail pair. Versions are sorted by date before
    surrogate keys are assigned, so a later version gets a higher key, as it would in incremental loads.
    """
    draft, key = store.draft(), DIM_PASSENGER.key
    draft.create(DIM_PASSENGER)
    attributes = F.struct(
        *(column for column in _OBSERVATION_COLUMNS if column not in key)
    )
    earliest = (
        observations.groupBy(*key)
        .agg(F.min_by(attributes, "valid_from").alias("first"))
        .select(*key, "first.*")
    )
    versions = filter_new_rows(earliest, draft[DIM_PASSENGER.name], key).orderBy(
        "valid_from", *key
    )
    draft.append(DIM_PASSENGER, draft.with_new_keys(DIM_PASSENGER, versions))
    return draft.publish(job="passenger catch-up")


def compute_history_changes(history: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the new versions from the observations and the stored versions they expire.

    Observations may span several load dates. Those on or before the ``valid_from`` of a passport's current version
    are ignored, which makes the load idempotent.
    """
    current = history.filter("is_current").join(
        observations, "passport_number", "left_semi"
    )
    timeline = current.select(*_OBSERVATION_COLUMNS, "version_no").unionByName(
        observations, allowMissingColumns=True
    )
    passport_window = Window.partitionBy("passport_number")
    ordered_window = passport_window.orderBy("valid_from")
    is_stored = F.col("version_no").isNotNull()
    current_valid_from = F.max(F.when(is_stored, F.col("valid_from"))).over(
        passport_window
    )
    versions = (
        timeline.withColumn(
            "is_due",
            is_stored
            | F.coalesce(F.col("valid_from") > current_valid_from, F.lit(True)),
        )
        .filter("is_due")
        .withColumn(
            "is_new", ~F.lag("email").over(ordered_window).eqNullSafe(F.col("email"))
        )
        .filter("is_new")
        .withColumns(
            {
                "was_stored": is_stored,
                "version_no": F.coalesce(
                    F.first("version_no").over(ordered_window) - 1, F.lit(0)
                )
                + F.row_number().over(ordered_window),
                "valid_to": F.lead("valid_from").over(ordered_window),
            }
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )
    return versions.filter("NOT (was_stored AND is_current)").select(
        PASSENGER_HISTORY.columns
    )


def load_passenger_history(store: TableStore, observations: DataFrame) -> Snapshot:
    """Expire superseded versions and insert new ones in a single commit. Other rows are not rewritten."""
    draft = store.draft()
    write = draft.upsert if PASSENGER_HISTORY.name in draft else draft.append
    draft.create(PASSENGER_HISTORY)
    write(
        PASSENGER_HISTORY,
        compute_history_changes(draft[PASSENGER_HISTORY.name], observations),
    )
    return draft.publish(job="passenger history")


def bookings_with_version(bookings: DataFrame, history: DataFrame) -> DataFrame:
    """Join each booking to the passenger version as of its UTC booking date, or version 1 if it predates them all."""
    versions = history.withColumnRenamed("passport_number", "passenger_passport")
    as_of_condition = F.expr(
        "(version_no = 1 OR valid_from <= booked_on) AND (valid_to IS NULL OR booked_on < valid_to)"
    )
    dated_bookings = bookings.withColumn("booked_on", utc_date("booked_at"))
    hot_keys = find_hot_keys(bookings, "passenger_passport")
    joined = salted_join(
        dated_bookings,
        versions,
        "passenger_passport",
        hot_keys,
        "booking_ref",
        "left",
        as_of_condition,
    )
    return joined.select(
        "booking_ref", "passenger_passport", "booked_on", "version_no", "email"
    )
