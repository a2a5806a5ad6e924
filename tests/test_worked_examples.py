"""Test analyses on small synthetic datasets, with hand-calculated expected results and exact boundary values."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from skyledger.analytics import passengers, payments
from skyledger.model import OPERATIONAL
from skyledger.network import connections, journeys, paths, rotations
from skyledger.quality import lines, profile, reconciliation, transitions
from skyledger.reports import currency, markets
from skyledger.sources.tables import create_literal_df
from skyledger.warehouse.views import build_warehouse_views
from tests.building import (
    DAY,
    parse_utc,
    make_csv_line,
    make_feed_df,
    make_table_dfs,
    make_single_sale,
    make_row,
)
from tests.comparing import collect_sorted_rows

MICROSECOND_IN_MINUTES = 1 / 60_000_000
ROUTES = [
    make_row("route"),
    make_row(
        "route", route_code="BBB-CCC", origin_airport="BBB", destination_airport="CCC"
    ),
]


def connecting_flight(flight_number: str, layover_minutes: float, **overrides) -> dict:
    """Build a one-hour flight that departs BBB `layover_minutes` after the default flight arrives there."""
    departure_time = make_row("flight")["arrival_time"] + timedelta(
        minutes=layover_minutes
    )
    schedule = {
        "departure_time": departure_time,
        "arrival_time": departure_time + timedelta(hours=1),
    }
    return make_row(
        "flight",
        flight_number=flight_number,
        route_code="BBB-CCC",
        **schedule,
        **overrides,
    )


def bookings_with_tickets(*booking_overrides: dict) -> dict[str, list[dict]]:
    """Build sequentially numbered bookings from the given overrides, with one ticket per booking."""
    refs = [f"B{index}" for index in range(len(booking_overrides))]
    return {
        "booking": [
            make_row("booking", booking_ref=ref, **overrides)
            for ref, overrides in zip(refs, booking_overrides, strict=True)
        ],
        "ticket": [
            make_row("ticket", ticket_number=f"T{ref}", booking_ref=ref) for ref in refs
        ],
    }


def test_hub_connections_require_layover_between_45_and_240_minutes(spark):
    layovers = (45 - MICROSECOND_IN_MINUTES, 45, 240, 240 + MICROSECOND_IN_MINUTES)
    flights = [
        make_row("flight"),
        *(
            connecting_flight(f"F{index}", layover)
            for index, layover in enumerate(layovers)
        ),
    ]
    connections_df = connections.hub_connections(
        make_table_dfs(spark, make_single_sale(flight=flights, route=ROUTES))
    )
    assert collect_sorted_rows(
        connections_df.filter("hub_airport = 'BBB'"), "connections", "min_wait_minutes"
    ) == [(2, 45)]


def test_earliest_arrivals_require_45_minute_minimum_connection_time(spark):
    flights = [
        make_row("flight"),
        connecting_flight("EARLY", 45 - MICROSECOND_IN_MINUTES),
        connecting_flight("MADE", 45),
        connecting_flight("LATE", 46),
    ]
    arrivals_df = paths.earliest_arrivals(
        make_table_dfs(spark, make_single_sale(flight=flights, route=ROUTES))
    ).filter("min_legs = 2")
    assert collect_sorted_rows(
        arrivals_df, "destination_airport", "earliest_arrival"
    ) == [("CCC", parse_utc("2026-03-01 10:45"))]


def test_journey_continues_after_layover_of_up_to_six_hours(spark):
    second_legs = [
        connecting_flight(f"F{index}", layover)
        for index, layover in enumerate(
            (-MICROSECOND_IN_MINUTES, 0, 360, 360 + MICROSECOND_IN_MINUTES)
        )
    ]
    second_leg_numbers = [leg["flight_number"] for leg in second_legs]
    bookings = (
        {"passenger_passport": second_leg_number, "flight_number": flight_number}
        for second_leg_number in second_leg_numbers
        for flight_number in ("A1100", second_leg_number)
    )
    rows = make_single_sale(
        flight=[make_row("flight"), *second_legs],
        route=ROUTES,
        **bookings_with_tickets(*bookings),
    )
    assert collect_sorted_rows(
        journeys.passenger_journeys(make_table_dfs(spark, rows))
    ) == [
        ("AAA", "BBB", 1, 2, 2),
        ("AAA", "CCC", 2, 2, 2),
        ("BBB", "CCC", 1, 2, 2),
    ]


def test_missed_connections_distinguish_delays_from_short_scheduled_layovers(spark):
    second_legs = [
        connecting_flight("SHORT", 45 - MICROSECOND_IN_MINUTES),
        connecting_flight("SAVED", 10, delay_minutes=45),
        connecting_flight("BROKEN", 45),
        connecting_flight("BARELY", 55 - MICROSECOND_IN_MINUTES),
        connecting_flight("MADE", 55),
        connecting_flight("GONE", 360, status="CANCELLED"),
        connecting_flight("STAY", 360 + MICROSECOND_IN_MINUTES, status="CANCELLED"),
    ]
    second_leg_numbers = [leg["flight_number"] for leg in second_legs]
    bookings = (
        {"passenger_passport": second_leg_number, "flight_number": flight_number}
        for second_leg_number in second_leg_numbers
        for flight_number in ("A1100", second_leg_number)
    )
    rows = make_single_sale(
        flight=[make_row("flight", delay_minutes=10), *second_legs],
        route=ROUTES,
        **bookings_with_tickets(*bookings),
    )
    assert collect_sorted_rows(
        journeys.missed_connections(make_table_dfs(spark, rows))
    ) == [("BBB", DAY, 6, 1, 2, 1, 4 / 6)]


@pytest.mark.parametrize(
    ("ground_minutes", "chains"),
    [(40, [(1, 5), (1, 10)]), (40 - MICROSECOND_IN_MINUTES, [(2, 15)])],
)
def test_delay_propagates_when_remaining_turnaround_is_under_30_minutes(
    spark, ground_minutes, chains
):
    flights = [
        make_row("flight", delay_minutes=10),
        connecting_flight("NEXT", ground_minutes, delay_minutes=5),
    ]
    assert (
        collect_sorted_rows(
            rotations.delay_chains(make_table_dfs(spark, {"flight": flights})),
            "flights",
            "total_delay",
        )
        == chains
    )


def test_fleet_utilization_counts_overlapping_flight_time_once(spark):
    flights = [
        make_row("flight"),
        connecting_flight("F1", -30),
        connecting_flight("F2", 0),
        connecting_flight("F3", 0, status="CANCELLED"),
    ]
    assert collect_sorted_rows(
        rotations.fleet_utilization(make_table_dfs(spark, {"flight": flights}))
    ) == [("XA-ONE", 3, 180, 120, 2)]


def test_rolling_spend_window_excludes_bookings_exactly_365_days_old(spark):
    minutes_per_year = 365 * 24 * 60
    booking_times = (
        parse_utc("2025-01-01") + timedelta(minutes=minutes)
        for minutes in (0, minutes_per_year - MICROSECOND_IN_MINUTES, minutes_per_year)
    )
    spend_df = passengers.passenger_rolling_spend(
        make_table_dfs(
            spark,
            bookings_with_tickets(
                *({"booked_at": booked_at} for booked_at in booking_times)
            ),
        )
    )
    assert collect_sorted_rows(spend_df, "booking_ref", "bookings_365d") == [
        ("B0", 1),
        ("B1", 2),
        ("B2", 2),
    ]


def test_first_decile_contains_highest_spenders(spark):
    bookings = (
        {"passenger_passport": f"P{amount}", "total_amount": Decimal(amount)}
        for amount in range(1, 21)
    )
    deciles_df = passengers.passenger_value_deciles(
        make_table_dfs(
            spark, bookings_with_tickets(*bookings, {"payment_status": "FAILED"})
        )
    )
    assert collect_sorted_rows(deciles_df, "decile", "total_spend") == [
        (decile, 43 - 4 * decile) for decile in range(1, 11)
    ]


def test_duplicate_bookings_flag_agencies(spark):
    duplicates = [{}, {"booked_at": parse_utc("2026-01-01")}]
    tables = make_table_dfs(
        spark,
        bookings_with_tickets(
            *duplicates,
            *[{"passenger_passport": "AGENCY"}] * 3,
            {"passenger_passport": "P2"},
        ),
    )
    assert collect_sorted_rows(
        payments.duplicate_bookings(tables, agency_bookings=3)
    ) == [
        ("AGENCY", "A1100", DAY, 3, "B2", 2, True),
        ("P1", "A1100", DAY, 2, "B1", 1, False),
    ]


def test_cancelled_flight_revenue_is_at_risk_regardless_of_payment_status(spark):
    bookings = (
        {"payment_status": status}
        for status in ("PAID", "PENDING", "FAILED", "REFUNDED")
    )
    flights = [
        make_row("flight"),
        make_row("flight", flight_number="OFF", status="CANCELLED"),
    ]
    rows = make_single_sale(
        flight=flights, **bookings_with_tickets(*bookings, {"flight_number": "OFF"})
    )
    risk_df = payments.revenue_at_risk(make_table_dfs(spark, rows))
    revenue_columns = (
        "secure_revenue",
        "pending_revenue",
        "unpaid_revenue",
        "cancelled_flight_revenue",
    )
    assert collect_sorted_rows(risk_df, *revenue_columns) == [(100, 100, 200, 100)]


def test_demand_by_country_pair_and_by_weekday(spark):
    rows = make_single_sale(
        country=[make_row("country"), make_row("country", country_code="XB")],
        city=[make_row("city"), make_row("city", city_code="BBB", country_code="XB")],
        airport=[
            make_row("airport"),
            make_row("airport", iata_code="BBB", city_code="BBB"),
        ],
        flight=[
            make_row("flight"),
            make_row("flight", flight_number="IDLE"),
            make_row("flight", flight_number="OFF", status="CANCELLED"),
        ],
        **bookings_with_tickets({}, {}),
    )
    warehouse = build_warehouse_views(make_table_dfs(spark, rows), DAY)
    assert collect_sorted_rows(markets.country_pair_sales(warehouse)) == [
        (2026, "XA", "XB", 1, 2, 200, 1000, 1.0)
    ]
    assert collect_sorted_rows(markets.weekday_demand(warehouse)) == [
        ("A1", 0, "Sunday   ", True, 2, 200, 2, 200, 0.01)
    ]


def test_changed_foreign_keys_and_passenger_attributes_are_reported_as_stale(spark):
    current_rows = make_single_sale(
        route=[make_row("route", origin_airport="BBB", destination_airport="AAA")],
        airline=[make_row("airline", country_code="XB")],
        passenger=[make_row("passenger", last_name="Birch", phone=None)],
    )
    stale_df = reconciliation.find_stale_members(
        make_table_dfs(spark, current_rows),
        build_warehouse_views(make_table_dfs(spark, make_single_sale()), DAY),
    )
    assert collect_sorted_rows(stale_df) == [
        ("dim_airline", "A1", "country_code", "XA", "XB"),
        ("dim_passenger", "P1", "last_name", "Ash", "Birch"),
        ("dim_passenger", "P1", "phone", "+100", None),
        ("dim_route", "AAA-BBB", "destination_airport", "BBB", "AAA"),
        ("dim_route", "AAA-BBB", "origin_airport", "AAA", "BBB"),
    ]


def test_file_scorecard_counts_each_error_type(spark):
    invalid_lines = [
        "a,b",
        make_csv_line("ticket", price="x", seat_number=None),
        make_csv_line("ticket", price=-1),
    ]
    feed_df = make_feed_df(
        spark,
        [(DAY, "ticket", line) for line in (make_csv_line("ticket"), *invalid_lines)],
    )
    assert collect_sorted_rows(lines.build_file_scorecard(feed_df)) == [
        (DAY, "ticket", 4, 1, 1, 1, 1, 0.25)
    ]


def test_transition_out_of_terminal_status_is_flagged_as_backwards(spark):
    statuses = ("USED", "CANCELLED", "ISSUED", "BOARDED")
    feed_df = make_feed_df(
        spark,
        [
            (DAY, "ticket", make_csv_line("ticket", ticket_status=status))
            for status in statuses
        ],
    )
    transitions_df = transitions.count_status_transitions(
        make_table_dfs(spark, make_single_sale())["ticket"], feed_df
    )
    assert collect_sorted_rows(
        transitions_df, "old_status", "new_status", "is_backwards"
    ) == [
        ("CANCELLED", "ISSUED", True),
        ("ISSUED", "BOARDED", False),
        ("USED", "CANCELLED", True),
        ("USED", "USED", False),
    ]


def test_each_ticket_is_converted_at_latest_valid_exchange_rate_and_rounded(spark):
    booking_times = ("2026-01-04 23:59", "2026-01-05", "2026-01-20")
    tables = make_table_dfs(
        spark,
        make_single_sale(
            **bookings_with_tickets(
                {},
                *(
                    {"currency": "xbd", "booked_at": parse_utc(booked_at)}
                    for booked_at in booking_times
                ),
            )
        ),
    )
    rate_rows = [
        ("XBD", date(2026, 1, day), rate)
        for day, rate in ((5, "0.12345"), (6, "0"), (7, None), (21, "9"))
    ]
    rates_df = create_literal_df(
        spark, rate_rows, "currency string, rate_date date, eur_per_unit decimal(12,6)"
    )
    report_df = currency.monthly_revenue_in_euros(
        build_warehouse_views(tables, DAY), tables["booking"], rates_df
    )
    assert collect_sorted_rows(report_df) == [
        (2026, 3, "March    ", 4, 1, Decimal("124.70"))
    ]


def test_column_profiles_compare_values_using_native_data_types(spark):
    bookings = (
        {"total_amount": Decimal(amount), "payment_method": None}
        for amount in ("9.5", "10", "10", "9.5", "0")
    )
    profiles_df = profile.column_profiles(
        make_table_dfs(spark, bookings_with_tickets(*bookings)),
        [OPERATIONAL["booking"]],
    )
    default_booked_at = "2026-01-10 12:00:00.000000"
    assert collect_sorted_rows(
        profiles_df.filter(
            "column_name IN ('booked_at', 'payment_method', 'total_amount')"
        )
    ) == [
        (
            "booking",
            "booked_at",
            5,
            0,
            1,
            default_booked_at,
            default_booked_at,
            default_booked_at,
            5,
        ),
        ("booking", "payment_method", 5, 5, 0, None, None, None, 0),
        ("booking", "total_amount", 5, 0, 3, "0.00", "10.00", "9.50", 2),
    ]
