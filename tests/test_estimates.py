"""Tests that compare sketch-based estimates with exact results."""

import pytest

from skyledger.analytics import queries
from skyledger.sources.sql import ACTIVE_TICKETS_CTE
from tests.comparing import arrow_to_tuples, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, samples, awkward_dir) -> str:
    return str(samples / "sf0.1") if request.param == "sample" else awkward_dir


def test_approx_distinct_passengers_within_tolerance_at_every_cube_level(
    spark, data_dir
):
    sql = """SELECT airline_code, date_trunc('month', scheduled_date)::DATE AS flight_month, count(*),
        count(DISTINCT passenger_passport)
        FROM booking JOIN flight USING (flight_number, scheduled_date) GROUP BY CUBE (airline_code, flight_month)"""
    exact = {row[:2]: row[2:] for row in arrow_to_tuples(run_sql(sql, data_dir))}
    estimated = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            queries.approx_distinct_passengers(spark, data_dir)
        )
    }
    assert estimated.keys() == exact.keys()
    for group_key, (booking_count, passenger_count) in exact.items():
        assert estimated[group_key] == (
            booking_count,
            pytest.approx(passenger_count, rel=0.05, abs=2),
        )


def test_approx_fare_quantiles_are_actual_prices_within_rank_tolerance(spark, data_dir):
    sql = f"""WITH {ACTIVE_TICKETS_CTE} SELECT route_code, cabin_class, list(price ORDER BY price)
        FROM live JOIN flight USING (flight_number, scheduled_date) GROUP BY ALL"""
    prices_by_group = {
        (route, cabin): prices
        for route, cabin, prices in arrow_to_tuples(run_sql(sql, data_dir))
    }
    result = collect_sorted_rows(queries.approx_fare_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == sorted(prices_by_group)
    for route, cabin, ticket_count, min_price, max_price, *quantiles in result:
        prices = prices_by_group[route, cabin]
        assert (ticket_count, min_price, max_price, quantiles) == (
            len(prices),
            prices[0],
            prices[-1],
            sorted(quantiles),
        )
        for probability, quantile in zip((0.1, 0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank for rank, price in enumerate(prices, start=1) if price == quantile
            ]
            assert (
                min(abs(rank - probability * ticket_count) for rank in ranks)
                <= 0.01 * ticket_count + 1
            )


def test_finds_frequent_bookers_across_many_input_splits(spark, data_dir, configure):
    configure({"spark.sql.files.maxPartitionBytes": "256k"})
    exact_counts = dict(
        arrow_to_tuples(
            run_sql(
                "SELECT passenger_passport, count(*) FROM booking GROUP BY 1", data_dir
            )
        )
    )
    booking_count = sum(exact_counts.values())
    result = collect_sorted_rows(queries.approx_frequent_bookers(spark, data_dir))
    assert {
        passport
        for passport, count in exact_counts.items()
        if count >= 0.0025 * booking_count
    } <= {row[0] for row in result}
    for passport, estimate, total in result:
        assert (
            total == booking_count and exact_counts[passport] >= 0.0015 * booking_count
        )
        assert abs(estimate - exact_counts[passport]) <= 0.001 * booking_count
