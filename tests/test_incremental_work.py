"""Check that a small increment shuffles no more data when the stored tables are 20x larger. All rows are synthetic."""

from datetime import date, timedelta
from types import SimpleNamespace

import pytest
from skyledger.plans.setup import bootstrap_store
from skyledger.sources.store import TableStore
from skyledger.streaming import bookings, flights, matching, tickets
from skyledger.warehouse.load import load_warehouse
from tests.building import (
    DAY,
    to_csv_lines,
    parse_utc,
    make_feed_df,
    make_table_dfs,
    make_single_sale,
    make_row,
    write_data_folder,
)
from tests.measuring import measured

JUNE = date(2026, 6, 1)
SIZES = (100, 2000)
EXPENSIVE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def make_sales_rows(ids: range) -> dict[str, list[dict]]:
    """Build a passenger, flight, booking, ticket and meal per ID. One hot passenger key has a third of the bookings."""
    rows = {
        "passenger": [],
        "flight": [],
        "booking": [],
        "ticket": [],
        "ticket_service": [],
    }
    for n in ids:
        booking_fields = {
            "passenger_passport": f"P{n if n % 3 else 0}",
            "booked_at": parse_utc("2025-01-01") + timedelta(hours=2 * n),
        }
        rows["passenger"].append(
            make_row("passenger", passport_number=f"P{n}", email=f"{n}@mail.example")
        )
        rows["flight"].append(make_row("flight", flight_number=f"F{n}"))
        rows["booking"].append(
            make_row(
                "booking", booking_ref=f"B{n}", flight_number=f"F{n}", **booking_fields
            )
        )
        rows["ticket"].append(
            make_row("ticket", ticket_number=f"T{n}", booking_ref=f"B{n}")
        )
        rows["ticket_service"].append(make_row("ticket_service", ticket_number=f"T{n}"))
    return rows


def make_populated_store(spark, base_dir, rows: dict[str, list[dict]]) -> TableStore:
    base_dir.mkdir()
    store = TableStore(spark, str(base_dir / "tables"))
    return bootstrap_store(
        store, write_data_folder(base_dir / "data", make_single_sale(**rows))
    ).store


def assert_independent_of_size(run_metrics) -> None:
    small_run_shuffled, large_run_shuffled = (
        metrics.records_shuffled for metrics in run_metrics
    )
    assert 0 < large_run_shuffled <= small_run_shuffled + 20
    assert not [
        operator
        for metrics in run_metrics
        for plan in metrics.plans
        for operator in EXPENSIVE_OPERATORS
        if operator in plan
    ]


STREAMING_JOBS = {
    "ticket_upsert": (
        "feed",
        lambda stream_df, targets: tickets.upsert_tickets(stream_df, targets.store),
    ),
    "ticket_matching": (
        "feed",
        lambda stream_df, targets: matching.match_tickets(stream_df, targets.store),
    ),
    "flight_alerts": (
        "feed",
        lambda stream_df, targets: flights.alert_on_changes(stream_df, targets.store),
    ),
    "booking_sessions": (
        "booking",
        lambda stream_df, targets: bookings.group_into_sessions(
            stream_df, targets.store
        ),
    ),
    "sales_fact": (
        "ticket",
        lambda stream_df, targets: tickets.append_sales(
            stream_df, targets.store.latest(), targets.warehouse, JUNE
        ),
    ),
}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_micro_batch_shuffle_is_independent_of_table_size(spark, tmp_path, name):
    (source_name, job), run_metrics = STREAMING_JOBS[name], []
    for size in SIZES:
        base_dir = tmp_path / str(size)
        store = make_populated_store(spark, base_dir, make_sales_rows(range(-5, size)))
        targets = SimpleNamespace(
            store=store, warehouse=TableStore(spark, str(base_dir / "warehouse"))
        )
        if name == "sales_fact":
            dimensions = [
                "dim_time",
                "dim_passenger",
                "dim_route",
                "dim_airline",
                "dim_aircraft",
            ]
            load_warehouse(store.latest(), targets.warehouse, JUNE, dimensions)
        for batch_id, rows in enumerate(
            (make_sales_rows(range(size)), make_sales_rows(range(-5, 5)))
        ):
            lines = (
                (DAY, table, line)
                for table, table_lines in to_csv_lines(rows).items()
                for line in table_lines
            )
            batch_df = (
                make_feed_df(spark, lines)
                if source_name == "feed"
                else make_table_dfs(spark, {source_name: rows[source_name]})[
                    source_name
                ]
            )
            batch_df.coalesce(1).write.parquet(
                str(base_dir / "arriving" / str(batch_id))
            )
            stream_df = spark.readStream.schema(batch_df.schema).parquet(
                f"{base_dir}/arriving", recursiveFileLookup=True
            )
            with measured(spark, base_dir / f"batch-{batch_id}") as metrics:
                job(stream_df, targets).trigger(
                    availableNow=True
                ).start().awaitTermination()
        run_metrics.append(metrics)
    assert_independent_of_size(run_metrics)
