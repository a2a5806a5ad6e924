import pytest
from pyspark.sql import functions as F

from skyledger.model.operational import BOOKING
from skyledger.operators import merge
from tests.building import parse_utc, make_table_dfs, make_row
from tests.comparing import collect_sorted_rows


def values(spark, rows: str, columns: str):
    return spark.sql(f"SELECT * FROM VALUES {rows} AS rows({columns})")


def test_upsert_overwrites_with_nulls_and_retains_preserved_columns(spark):
    target_df = values(
        spark, "(1, 'old', 8), (2, 'old', NULL), (3, 'old', 8)", "id, phone, seats"
    )
    updates_df = values(
        spark, "(1, NULL, 0), (2, 'new', 0), (4, 'new', 0)", "id, phone, seats"
    )
    merged_df = merge.upsert(target_df, updates_df, ["id"], kept=["seats"])
    assert collect_sorted_rows(merged_df) == [
        (1, None, 8),
        (2, "new", None),
        (3, "old", 8),
        (4, "new", 0),
    ]


def test_upsert_matches_on_full_composite_key(spark):
    target_df = values(
        spark, "('F1', 1, 'old'), ('F1', 2, 'old')", "number, day, status"
    )
    updates_df = values(
        spark, "('F1', 2, 'new'), ('F1', 3, 'new')", "number, day, status"
    )
    assert collect_sorted_rows(
        merge.upsert(target_df, updates_df, ["number", "day"]), "day", "status"
    ) == [(1, "old"), (2, "new"), (3, "new")]


def test_latest_returns_last_version_with_preserved_columns_from_first(spark):
    versions_df = values(
        spark,
        "(1, 1, 9, 'a', 'first'), (1, 2, 1, NULL, 'second')",
        "id, day, line, phone, created",
    )
    assert collect_sorted_rows(
        merge.latest(versions_df, ["id"], ["day", "line"], kept=["created"])
    ) == [(1, 2, 1, None, "first")]


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    bookings_df = make_table_dfs(
        spark, {"booking": [make_row("booking", payment_status=None)]}
    )["booking"]
    partial_df = bookings_df.drop("booked_at", "currency", "payment_method").withColumn(
        "load_time", F.lit(parse_utc("2026-06-08"))
    )
    conformed_df = merge.conform_to_schema(partial_df, BOOKING)
    assert conformed_df.columns == BOOKING.columns
    assert collect_sorted_rows(
        conformed_df, "booked_at", "currency", "payment_status", "payment_method"
    ) == [(parse_utc("2026-06-08"), "EUR", None, None)]
    with pytest.raises(ValueError, match="booking.total_amount"):
        merge.conform_to_schema(bookings_df.drop("total_amount"), BOOKING)


def test_initial_surrogate_keys_are_unique_and_incremental_keys_are_contiguous(spark):
    df = spark.range(0, 700, 1, 7).filter("id NOT BETWEEN 100 AND 299")
    initial_keys, incremental_keys = (
        [
            key
            for _, key in collect_sorted_rows(
                merge.with_surrogate_key(df, "key", offset)
            )
        ]
        for offset in (0, 41)
    )
    assert initial_keys == sorted(set(initial_keys)) and initial_keys[0] == 1
    assert incremental_keys == list(range(42, 542))
