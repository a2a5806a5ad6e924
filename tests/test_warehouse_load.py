"""Tests for the warehouse load and standard reports, using small synthetic inputs and hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skyledger.functions.measures import mean_amount
from skyledger.model import OPERATIONAL, WAREHOUSE
from skyledger.plans.quarantine_load import load_with_quarantine
from skyledger.plans.setup import bootstrap_store, compact_tables
from skyledger.sources.store import TableStore
from skyledger.sources.tables import read_stored_tables
from skyledger.streaming.tickets import upsert_tickets
from skyledger.warehouse.load import (
    BUILDERS,
    Checks,
    WarehouseLoad,
    WarehouseRejected,
    load_warehouse,
)
from skyledger.warehouse.passenger_history import (
    load_passenger_history,
    to_observations,
)
from skyledger.warehouse.restatement import restate_flight_fact
from tests.building import make_table_dfs, make_single_sale, make_row, write_data_folder
from tests.comparing import collect_sorted_rows

JUNE, JULY, AUGUST = (date(2026, month, 1) for month in (6, 7, 8))


def incremental_rows() -> dict[str, list[dict]]:
    """Return ``make_single_sale`` rows with a renamed airline, a new email, T1 cancelled and two new tickets."""
    return make_single_sale(
        airline=[make_row("airline", airline_name="Renamed")],
        passenger=[make_row("passenger", email="new@mail.example")],
        ticket=[
            make_row("ticket", ticket_status="CANCELLED"),
            make_row("ticket", ticket_number="T2"),
            make_row("ticket", ticket_number="T3"),
        ],
        ticket_service=[
            make_row("ticket_service"),
            make_row("ticket_service", ticket_number="T2"),
        ],
    )


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    """Return warehouse snapshots after the initial load, a refresh, and a rerun of that refresh."""
    store = TableStore(spark, str(tmp_path_factory.mktemp("warehouse")))
    loads = (
        (make_single_sale(), JUNE),
        (incremental_rows(), JULY),
        (incremental_rows(), AUGUST),
    )
    return [
        load_warehouse(make_table_dfs(spark, rows), store, load_date)
        for rows, load_date in loads
    ]


def test_refresh_preserves_existing_rows_and_keys_and_is_idempotent(refreshed):
    initial_snapshot, refresh_snapshot, rerun_snapshot = refreshed
    for name in WAREHOUSE:
        assert set(collect_sorted_rows(initial_snapshot[name])) <= set(
            collect_sorted_rows(refresh_snapshot[name])
        )
        assert collect_sorted_rows(rerun_snapshot[name]) == collect_sorted_rows(
            refresh_snapshot[name]
        )
    assert collect_sorted_rows(refresh_snapshot["dim_airline"], "airline_name") == [
        ("Air One",)
    ]
    assert (
        collect_sorted_rows(refresh_snapshot["fact_ticket_sales"], "ticket_status")
        == [("USED",)] * 3
    )
    assert collect_sorted_rows(
        refresh_snapshot["fact_flight_performance"], "tickets_sold"
    ) == [(1,)]


def test_mean_amount_rounds_half_away_from_zero_without_double_rounding(spark):
    totals_df = spark.sql(
        "SELECT * FROM VALUES (0.01::decimal(20,2), 2L), (100.00, 20001L) AS totals(amount, tickets)"
    )
    means_df = totals_df.select(
        "tickets", mean_amount(totals_df.amount, totals_df.tickets)
    )
    assert collect_sorted_rows(means_df) == [
        (2, Decimal("0.01")),
        (20001, Decimal("0.00")),
    ]


def test_service_link_is_deferred_until_its_ticket_loads(spark, store):
    initial_snapshot = load_warehouse(
        make_table_dfs(spark, make_single_sale(booking=[])), store, JUNE
    )
    assert collect_sorted_rows(initial_snapshot["rejected_service_links"]) == [
        ("T1", "MEAL", 2, 30)
    ]
    assert collect_sorted_rows(
        initial_snapshot["fact_flight_performance"], "tickets_sold", "total_revenue"
    ) == [(0, 0)]
    assert initial_snapshot["bridge_ticket_service"].count() == 0

    refresh_snapshot = load_warehouse(
        make_table_dfs(spark, make_single_sale()), store, JULY
    )
    assert (
        refresh_snapshot["rejected_service_links"].count(),
        refresh_snapshot["fact_ticket_service"].count(),
    ) == (0, 1)


def test_rejected_strict_load_publishes_only_violations_and_corrected_rerun_succeeds(
    spark, store
):
    with pytest.raises(WarehouseRejected) as exc_info:
        load_warehouse(
            make_table_dfs(spark, make_single_sale(booking=[])),
            store,
            JUNE,
            checks=Checks.STRICT,
        )
    assert collect_sorted_rows(exc_info.value.violations, "rule_name", "row_key") == [
        ("ticket_not_loaded", "T1|MEAL")
    ]
    assert list(store.latest()) == ["warehouse_violations"]

    snapshot = load_warehouse(
        make_table_dfs(spark, make_single_sale()), store, JUNE, checks=Checks.STRICT
    )
    assert (
        snapshot["fact_ticket_service"].count(),
        snapshot["warehouse_violations"].count(),
    ) == (1, 0)


def test_strict_load_rejects_smallint_overflow_in_tickets_sold(spark, store):
    source = make_table_dfs(spark, make_single_sale())
    source["ticket"] = source["ticket"].withColumn(
        "ticket_number", F.expr("explode(sequence(1, 32768)::array<string>)")
    )
    with pytest.raises(WarehouseRejected) as exc_info:
        load_warehouse(
            source, store, JUNE, ["fact_flight_performance"], checks=Checks.STRICT
        )
    assert collect_sorted_rows(exc_info.value.violations, "rule_name", "row_key") == [
        ("tickets_sold", "A1100|2026-03-01")
    ]


def test_default_load_rejects_duplicate_keys_and_rule_violations(spark, store):
    invalid_rows = make_single_sale(
        ticket=[make_row("ticket", cabin_class="DECK")],
        service=[make_row("service")] * 2,
        ticket_service=[],
    )
    with pytest.raises(WarehouseRejected) as exc_info:
        load_warehouse(make_table_dfs(spark, invalid_rows), store, JUNE)
    assert collect_sorted_rows(
        exc_info.value.violations, "table_name", "rule_kind"
    ) == [
        ("dim_service", "repeated_key"),
        ("fact_ticket_sales", "domain"),
    ]


def test_restart_rebuilds_staged_tables_when_source_changes(spark, store, tmp_path):
    data_dir = write_data_folder(tmp_path / "data", make_single_sale())
    WarehouseLoad(read_stored_tables(spark, data_dir), store, JUNE).write(
        ["fact_ticket_sales"]
    )
    write_data_folder(
        tmp_path / "data",
        make_single_sale(
            ticket=[make_row("ticket"), make_row("ticket", ticket_number="T2")]
        ),
    )
    snapshot = load_warehouse(read_stored_tables(spark, data_dir), store, JUNE)
    assert snapshot["fact_ticket_sales"].count() == 2
    assert collect_sorted_rows(snapshot["fact_flight_performance"], "tickets_sold") == [
        (2,)
    ]


def test_deferred_rows_load_once_missing_parents_arrive(spark, store, tmp_path):
    source_store = TableStore(spark, str(tmp_path / "tables"))
    bootstrap_store(
        source_store,
        write_data_folder(tmp_path / "data", make_single_sale(country=[], service=[])),
    )
    fact_tables = (
        "fact_flight_performance",
        "fact_ticket_sales",
        "bridge_ticket_service",
        "fact_ticket_service",
    )
    counts = [
        [load_warehouse(source_store.latest(), store, JUNE)[fact_tables[0]].count()]
    ]
    for parent, tables_to_load in (
        ("country", fact_tables),
        ("service", fact_tables[:3]),
        ("aircraft", fact_tables),
    ):
        draft = source_store.draft()
        draft.upsert(
            OPERATIONAL[parent],
            make_table_dfs(spark, {parent: [make_row(parent)]})[parent],
        )
        snapshot = load_warehouse(draft.publish(), store, JULY, tables_to_load)
        counts.append([snapshot[name].count() for name in fact_tables])
    assert counts == [[0], [1, 1, 0, 0], [1, 1, 1, 0], [1, 1, 1, 1]]
    assert all(snapshot[f"waiting_for_{name}"].isEmpty() for name in fact_tables)


def test_failed_table_build_is_not_retried_and_restart_completes_load(
    spark, store, monkeypatch
):
    source = make_table_dfs(spark, make_single_sale())
    attempts = []

    def failing_builder(load):
        attempts.append(load)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setitem(BUILDERS, "fact_ticket_sales", failing_builder)
        load_warehouse(source, store, JUNE)
    assert (len(attempts), store.latest().version) == (1, 0)
    assert load_warehouse(source, store, JUNE)["fact_ticket_service"].count() == 1


def test_flight_restatement_preserves_surrogate_key_and_is_idempotent(spark, store):
    fact_table = "fact_flight_performance"
    ((surrogate_key,),) = collect_sorted_rows(
        restate_flight_fact(make_table_dfs(spark, make_single_sale()), store, JUNE)[
            fact_table
        ],
        "flight_perf_id",
    )
    for _ in range(2):
        snapshot = restate_flight_fact(
            make_table_dfs(spark, incremental_rows()), store, JULY
        )
        assert collect_sorted_rows(
            snapshot[fact_table], "flight_perf_id", "tickets_sold", "total_revenue"
        ) == [(surrogate_key, 2, 200)]


def test_reverted_email_creates_two_dimension_rows_and_three_history_rows(spark, store):
    for load_date, email in ((JUNE, "a"), (JULY, "b"), (AUGUST, "a"), (AUGUST, "a")):
        source = make_table_dfs(
            spark,
            {"passenger": [make_row("passenger", email=email, phone=str(load_date))]},
        )
        load_warehouse(source, store, load_date, ["dim_passenger"])
        load_passenger_history(store, to_observations(source["passenger"], load_date))
    assert collect_sorted_rows(
        store.latest()["dim_passenger"], "email", "phone", "valid_to"
    ) == [
        ("a", "2026-06-01", None),
        ("b", "2026-07-01", None),
    ]
    history_df = store.latest()["passenger_history"]
    assert collect_sorted_rows(
        history_df, "version_no", "email", "valid_from", "valid_to", "is_current"
    ) == [
        (1, "a", JUNE, JULY, False),
        (2, "b", JULY, AUGUST, False),
        (3, "a", AUGUST, None, True),
    ]
