"""Tests for how often loads scan and shuffle large tables. All rows are synthetic."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skyledger.model import OPERATIONAL
from skyledger.operators import gate
from skyledger.operators.skew import MIN_PIECES
from skyledger.quality.profile import column_profiles, profile_with_bounded_tasks
from skyledger.quality.reconciliation import reconcile_monthly_sales
from skyledger.sources.store import TableStore
from skyledger.sources.tables import read_stored_tables
from skyledger.streaming.replay import replay
from skyledger.streaming.tickets import append_sales
from skyledger.warehouse import queries
from skyledger.warehouse.load import WarehouseLoad, load_warehouse
from tests.building import (
    make_csv_line,
    make_table_dfs,
    make_single_sale,
    make_row,
    write_data_folder,
)
from tests.comparing import collect_sorted_rows
from tests.measuring import ExecutionMetrics, measured
from tests.settings import changed_settings
from tests.test_incremental_work import JUNE, make_populated_store, make_sales_rows

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(scope="module", autouse=True)
def as_if_large(spark):
    with changed_settings(spark, NO_BROADCAST_SETTINGS):
        yield


@pytest.fixture(scope="module")
def loads(spark, as_if_large, tmp_path_factory):
    """Run an initial load and a refresh. Tickets X1 and X2 have no booking, and T1 has an unknown service."""
    base_dir = tmp_path_factory.mktemp("costs")
    rows = make_sales_rows(range(50))
    rows["ticket"].append(make_row("ticket", ticket_number="X1", booking_ref="NONE"))
    rows["ticket_service"] += [
        make_row("ticket_service", ticket_number="X1"),
        make_row("ticket_service", service_code="NONE"),
    ]
    source_store = make_populated_store(spark, base_dir / "source", rows)
    warehouse_store = TableStore(spark, str(base_dir / "warehouse"))
    with measured(spark, base_dir / "first") as initial_metrics:
        initial_snapshot = load_warehouse(source_store.latest(), warehouse_store, JUNE)
    draft = source_store.draft()
    tickets = [
        make_row("ticket", ticket_number="T50"),
        make_row("ticket", ticket_number="X2", booking_ref="NONE"),
    ]
    draft.upsert(
        OPERATIONAL["ticket"], make_table_dfs(spark, {"ticket": tickets})["ticket"]
    )
    with measured(spark, base_dir / "refresh") as refresh_metrics:
        refreshed_snapshot = load_warehouse(draft.publish(), warehouse_store, JUNE)
    return SimpleNamespace(
        source=draft.base,
        first=initial_metrics,
        loaded=initial_snapshot,
        refresh=refresh_metrics,
        refreshed=refreshed_snapshot,
    )


@pytest.fixture(scope="module")
def resumed(spark, as_if_large, tmp_path_factory):
    """Stop a load after the sales fact and resume it. T2 and the cancelled T3 have no passenger; T4 has no booking."""
    base_dir = tmp_path_factory.mktemp("resumed")
    rows = make_single_sale(
        booking=[
            make_row("booking"),
            make_row("booking", booking_ref="B2", passenger_passport="NONE"),
        ],
        ticket=[
            make_row("ticket"),
            make_row("ticket", ticket_number="T2", booking_ref="B2"),
            make_row(
                "ticket",
                ticket_number="T3",
                booking_ref="B2",
                ticket_status="CANCELLED",
            ),
            make_row("ticket", ticket_number="T4", booking_ref="NONE"),
        ],
        ticket_service=[
            make_row("ticket_service"),
            make_row("ticket_service", ticket_number="T2"),
        ],
    )
    source = read_stored_tables(spark, write_data_folder(base_dir / "data", rows))
    warehouse_dir = str(base_dir / "warehouse")
    with measured(spark, base_dir / "start") as start_metrics:
        WarehouseLoad(source, TableStore(spark, warehouse_dir), JUNE).write(
            ["fact_ticket_sales"]
        )
    with measured(spark, base_dir / "restart") as restart_metrics:
        snapshot = load_warehouse(source, TableStore(spark, warehouse_dir), JUNE)
    return SimpleNamespace(
        source=source, start=start_metrics, restart=restart_metrics, loaded=snapshot
    )


def find_write_plan(metrics: ExecutionMetrics, table_name: str) -> str:
    return next(
        plan
        for plan in metrics.plans
        if re.search(rf"Arguments: file:\S*/{table_name}/\w+,", plan)
    )


def count_shuffles(column: str, plan: str) -> int:
    return sum(
        f"{column}#" in columns
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    )


def sorts_by(column: str, plan: str) -> bool:
    return bool(re.search(rf"\) Sort.*\nInput .*\nArguments: \[{column}#", plan))


def test_refresh_lists_pending_rows_without_rescanning_source(loads):
    assert "/ticket.parquet" not in find_write_plan(
        loads.refresh, "waiting_for_fact_ticket_sales"
    )
    assert "/ticket_service.parquet" not in find_write_plan(
        loads.refresh, "waiting_for_fact_ticket_service"
    )
    assert collect_sorted_rows(loads.refreshed["waiting_for_fact_ticket_sales"]) == [
        ("X1",),
        ("X2",),
    ]
    for table_name in ("bridge_ticket_service", "fact_ticket_service"):
        assert collect_sorted_rows(loads.refreshed[f"waiting_for_{table_name}"]) == [
            ("T1",),
            ("X1",),
        ]


def test_initial_load_shuffles_ticket_columns_once(loads):
    assert (
        count_shuffles("cabin_class", find_write_plan(loads.first, "fact_ticket_sales"))
        == 1
    )
    assert loads.loaded["fact_ticket_sales"].count() == 50


def test_initial_load_lists_pending_purchases_without_shuffle(loads):
    assert "Exchange" not in find_write_plan(
        loads.first, "waiting_for_fact_ticket_service"
    )
    assert collect_sorted_rows(loads.loaded["waiting_for_fact_ticket_service"]) == [
        ("T1",),
        ("X1",),
    ]


def test_restart_aggregates_flights_and_lists_pending_tickets_without_rejoining_source(
    resumed,
):
    assert not any(
        re.search(r"/(ticket|booking)\.parquet", plan) for plan in resumed.restart.plans
    )
    assert collect_sorted_rows(
        resumed.loaded["fact_ticket_sales"], "ticket_number"
    ) == [("T1",)]
    assert collect_sorted_rows(resumed.loaded["waiting_for_fact_ticket_sales"]) == [
        ("T2",),
        ("T3",),
        ("T4",),
    ]
    assert collect_sorted_rows(
        resumed.loaded["fact_flight_performance"], "tickets_sold", "total_revenue"
    ) == [(2, 200)]


def test_restart_builds_service_fact_from_bridge_without_shuffle(
    spark, resumed, store, tmp_path
):
    WarehouseLoad(resumed.source, store, JUNE).write(["bridge_ticket_service"])
    with measured(spark, tmp_path / "events") as restart_metrics:
        snapshot = load_warehouse(resumed.source, store, JUNE, ["fact_ticket_service"])
    assert "Exchange" not in find_write_plan(restart_metrics, "fact_ticket_service")
    ((passenger_key,),) = collect_sorted_rows(
        snapshot["dim_passenger"], "passenger_key"
    )
    actual = collect_sorted_rows(
        snapshot["fact_ticket_service"],
        "ticket_number",
        "time_id",
        "passenger_key",
        "price_paid",
    )
    assert actual == [("T1", 20260301, passenger_key, 30)]


def test_rejected_rows_are_separated_without_sorting(resumed):
    assert not any(
        sorts_by("part", plan)
        for plan in (*resumed.start.plans, *resumed.restart.plans)
    )
    assert collect_sorted_rows(resumed.loaded["rejected_service_links"]) == [
        ("T2", "MEAL", 2, 30)
    ]


def test_loading_only_flight_fact_does_not_write_sales_fact(resumed, store):
    snapshot = load_warehouse(resumed.source, store, JUNE, ["fact_flight_performance"])
    assert collect_sorted_rows(
        snapshot["fact_flight_performance"], "tickets_sold", "total_revenue"
    ) == [(2, 200)]
    assert "fact_ticket_sales" not in snapshot.filled()


def test_profiling_distributes_distinct_values_across_small_tasks(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "data", make_single_sale(**make_sales_rows(range(3000)))
    )
    with measured(spark, tmp_path / "plain") as baseline_metrics:
        expected = collect_sorted_rows(
            column_profiles(read_stored_tables(spark, data_dir))
        )
    with measured(spark, tmp_path / "spread") as bounded_metrics:
        profile_df = profile_with_bounded_tasks(
            spark,
            lambda session: read_stored_tables(session, data_dir),
            task_bytes=32 << 10,
        )
    assert collect_sorted_rows(profile_df) == expected
    assert (
        bounded_metrics.most_records_to_a_task
        < baseline_metrics.most_records_to_a_task / 4
    )


def test_flight_aggregation_does_not_sort_tickets_or_bookings(loads):
    assert not sorts_by(
        "booking_ref", find_write_plan(loads.first, "fact_flight_performance")
    )
    assert (
        collect_sorted_rows(
            loads.loaded["fact_flight_performance"], "tickets_sold", "total_revenue"
        )
        == [(1, 100)] * 50
    )


def test_initial_load_validates_in_small_splits_without_changing_session_config(
    spark, store, monkeypatch
):
    config_key = "spark.sql.files.maxPartitionBytes"
    split_sizes = []
    original_check = gate.keeps_constraints

    def spy_check(tables, rows, trusted):
        split_sizes.extend(df.sparkSession.conf.get(config_key) for df in rows.values())
        return original_check(tables, rows, trusted)

    monkeypatch.setattr(gate, "keeps_constraints", spy_check)
    load_warehouse(
        make_table_dfs(spark, make_single_sale()), store, JUNE, ["dim_passenger"]
    )
    assert split_sizes == ["16m"] != [spark.conf.get(config_key)]


def test_reconciliation_does_not_sort_tickets_or_bookings(spark, loads, tmp_path):
    with measured(spark, tmp_path / "events") as metrics:
        assert collect_sorted_rows(
            reconcile_monthly_sales(loads.source, loads.loaded),
            "source_tickets",
            "balanced",
        ) == [(50, True)]
    assert not any(sorts_by("booking_ref", plan) for plan in metrics.plans)


def test_joins_sales_to_passengers_without_sorting(spark, tmp_path):
    sales_df = queries.fact_ticket_sales(
        spark, write_data_folder(tmp_path / "data", make_single_sale())
    )
    with measured(spark, tmp_path / "events") as metrics:
        assert collect_sorted_rows(sales_df, "ticket_number", "passport_number") == [
            ("T1", "P1")
        ]
    assert not any(sorts_by("passenger_key", plan) for plan in metrics.plans)


def test_increment_query_does_not_shuffle_stored_tickets(spark, tmp_path):
    tickets = [make_row("ticket", ticket_number=f"T{number}") for number in range(500)]
    lines = [(JUNE, "ticket", make_csv_line("ticket", ticket_number="NEW"))]
    data_dir = write_data_folder(
        tmp_path / "data", make_single_sale(ticket=tickets), lines
    )
    increment_df = queries.ticket_sales_increment(spark, data_dir)
    with measured(spark, tmp_path / "events") as metrics:
        assert collect_sorted_rows(increment_df, "ticket_number", "was_stored") == [
            ("NEW", False)
        ]
    # The only passenger is a hot key, so its row is shuffled once per salt bucket.
    assert metrics.records_shuffled - MIN_PIECES < 50


def test_joins_purchases_to_tickets_without_sorting(loads):
    for table_name in ("bridge_ticket_service", "fact_ticket_service"):
        assert not sorts_by("ticket_number", find_write_plan(loads.first, table_name))
        assert loads.loaded[table_name].count() == 50


def test_ticket_micro_batch_is_materialised_once(spark, store, tmp_path):
    source = make_table_dfs(spark, make_single_sale())
    load_warehouse(source, store, JUNE, ["fact_ticket_sales"])
    batch_dfs = make_table_dfs(
        spark,
        {
            "ticket": [
                make_row("ticket", ticket_number=number)
                for number in ("T1", "T2", "T2")
            ]
        },
    )
    with measured(spark, tmp_path / "events") as metrics:
        replay(
            batch_dfs["ticket"],
            F.lit(0),
            lambda stream_df: append_sales(stream_df, source, store, JUNE),
        )
    writes = set(
        re.findall(r"Arguments: (file:\S*/rows), .*\[(.*)\]", "".join(metrics.plans))
    )
    assert (
        sum(
            "cabin_class" in columns and "payment_status" not in columns
            for _, columns in writes
        )
        == 1
    )
    assert collect_sorted_rows(
        store.latest()["fact_ticket_sales"], "ticket_number"
    ) == [("T1",), ("T2",)]
