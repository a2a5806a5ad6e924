"""Job registry used by the CLI to look up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skyledger.analytics import bundles, capacity, estimates, passengers, payments
from skyledger.analytics import queries as analytics_queries
from skyledger.ml import anomalies, recommendations
from skyledger.ml import queries as ml_queries
from skyledger.model import Tables
from skyledger.model.operational import BOOKING
from skyledger.network import connections, journeys, paths, rotations, seats, traffic
from skyledger.network import queries as network_queries
from skyledger.plans import queries as load_queries
from skyledger.quality import integrity, profile
from skyledger.quality import queries as quality_queries
from skyledger.reports import ancillary, markets, operational, punctuality, revenue
from skyledger.reports import queries as report_queries
from skyledger.sources.feed import FEED_SCHEMA
from skyledger.sources.store import TableStore
from skyledger.streaming import bookings, flights, matching, tickets
from skyledger.streaming import queries as streaming_queries
from skyledger.warehouse import queries as warehouse_queries

_QUERY_MODULES = (
    load_queries,
    warehouse_queries,
    report_queries,
    quality_queries,
    analytics_queries,
    network_queries,
    streaming_queries,
    ml_queries,
)

# End-to-end jobs that run against a data directory: the public functions of each package's ``queries`` module.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_OPERATIONAL_REPORTS = (
    operational.route_revenue,
    operational.passenger_activity,
    operational.delayed_flights,
    operational.row_count_audit,
    integrity.orphans,
    integrity.shared_unique_values,
    profile.column_profiles,
    payments.booking_amount_mismatches,
    payments.duplicate_bookings,
    payments.payment_mix,
    payments.revenue_at_risk,
    payments.unflown_revenue,
    capacity.booking_curve,
    capacity.cabin_load_factor,
    capacity.route_yield,
    passengers.passenger_cohorts,
    passengers.passenger_identity_clusters,
    passengers.passenger_rolling_spend,
    passengers.passenger_value_deciles,
    bundles.service_bundles,
    estimates.fare_quantiles,
    estimates.frequent_bookers,
    rotations.aircraft_turnarounds,
    rotations.delay_chains,
    rotations.fleet_utilization,
    seats.seat_conflicts,
    connections.hub_connections,
    journeys.missed_connections,
    journeys.passenger_journeys,
    traffic.airport_hourly_traffic,
    traffic.airport_importance,
    paths.earliest_arrivals,
    paths.shortest_route_distances,
    anomalies.score_bookings,
    recommendations.recommend_services,
)
_WAREHOUSE_REPORTS = (
    revenue.monthly_revenue,
    revenue.airline_revenue,
    revenue.route_cabin_sales,
    revenue.revenue_rollup,
    revenue.monthly_airline_growth,
    revenue.top_routes_per_airline,
    ancillary.ancillary_revenue,
    ancillary.service_attach_rate,
    markets.country_pair_sales,
    markets.weekday_demand,
    punctuality.airline_punctuality,
)

# Reports and analytics that run on already loaded tables.
REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    report.__name__: report for report in (*_OPERATIONAL_REPORTS, *_WAREHOUSE_REPORTS)
}

# Streaming jobs that depend only on their input stream, each paired with its input schema.
STREAMS: dict[str, tuple[Callable[[DataFrame, TableStore], DataStreamWriter], str]] = {
    "ticket_upsert": (tickets.upsert_tickets, FEED_SCHEMA),
    "ticket_matching": (matching.match_tickets, FEED_SCHEMA),
    "flight_alerts": (flights.alert_on_changes, FEED_SCHEMA),
    "weekly_bookings": (bookings.total_weekly, BOOKING.schema),
    "booking_sessions": (bookings.group_into_sessions, BOOKING.schema),
}
