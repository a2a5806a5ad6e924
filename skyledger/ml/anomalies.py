"""Unsupervised anomaly detection for booking fraud and data entry errors.

Each booking is checked against a set of anomaly rules. Each rule is weighted by its log inverse frequency in the data,
so the score measures how unusual a booking's combination of flags is, and the triggered rules explain it.
Baselines use leave-one-out statistics, so a booking or day never contributes to its own baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import utc_date
from skyledger.functions.measures import is_active_ticket
from skyledger.model import FLIGHT_KEY, Tables
from skyledger.operators.skew import find_hot_keys, salted_join
from skyledger.session import map_concurrently
from skyledger.sources.scratch import materialize

# Floor on the standard deviation of log amounts, so that a few identical amounts do not cause false positives.
_MIN_STDDEV = 0.25


def _aggregate_moments(column: str) -> Column:
    return F.expr(
        f"struct(count({column}) AS n, sum(double({column})) AS total, sum(pow({column}, 2)) AS squares)"
    )


def _leave_one_out_stats_sql(moments: str, value: str) -> tuple[str, str]:
    """Return SQL for a group's mean and standard deviation excluding ``value``. Both are null if no others remain."""
    mean = f"try_divide({moments}.total - {value}, {moments}.n - 1)"
    return (
        mean,
        f"sqrt(abs(try_divide({moments}.squares - pow({value}, 2), {moments}.n - 1) - pow({mean}, 2)))",
    )


def _fare_z_score_sql(moments: str) -> str:
    mean, stddev = _leave_one_out_stats_sql(moments, "fare")
    return f"(fare - {mean}) / greatest({stddev}, {_MIN_STDDEV}D)"


ANOMALY_RULES = {
    "amount_differs_from_tickets": "total_amount != ticket_total",
    "paid_without_ticket": "tickets IS NULL AND payment_status = 'PAID'",
    "live_ticket_not_paid": "live_tickets > 0 AND payment_status IN ('FAILED', 'REFUNDED')",
    "free_of_charge": "tickets > 0 AND total_amount = 0",
    "fare_unusual_for_route": f"abs({_fare_z_score_sql('route')}) > 4 AND route.n > 20",
    "fare_unusual_for_account": f"{_fare_z_score_sql('account')} > 3 AND account.n > 10",
    "booked_after_departure": "booked_at > departure_time",
    "booked_before_birth": "booked_on < date_of_birth",
    "unknown_passenger": "date_of_birth IS NULL",
    "unknown_flight": "departure_time IS NULL",
    "burst_of_bookings": "is_burst",
    "repeated_payment_failures": "has_failures",
}


def _build_booking_features(tables: Tables) -> DataFrame:
    """Enrich each booking with its ticket totals, its flight, and its log amount per ticket as ``fare``."""
    tickets = tables["ticket"].groupBy("booking_ref")
    tickets = tickets.agg(
        F.count("*").alias("tickets"),
        F.count_if(is_active_ticket()).alias("live_tickets"),
        F.sum("price").alias("ticket_total"),
        F.bool_or(F.col("cabin_class") != "ECONOMY").alias("is_premium"),
    )
    flights = tables["flight"].select(*FLIGHT_KEY, "route_code", "departure_time")
    bookings = (
        tables["booking"]
        .join(tickets, "booking_ref", "left")
        .join(flights, FLIGHT_KEY, "left")
    )
    return bookings.withColumns(
        {
            "fare": F.expr("ln(double(total_amount) / tickets)"),
            "booked_on": utc_date("booked_at"),
        }
    )


def _find_anomalous_days(bookings: DataFrame) -> DataFrame:
    """Return the days on which an account had far more bookings or failed payments than on its other days.

    Baselines are per account to allow for high-volume agencies. Accounts with no other days use the global baseline.
    """
    by_account_day = bookings.groupBy("passenger_passport", "booked_on")
    daily_counts = materialize(
        by_account_day.agg(
            F.count("*").alias("made"),
            F.expr("count_if(payment_status = 'FAILED') AS failed"),
        )
    )
    metrics = ("made", "failed")
    totals = daily_counts.selectExpr(
        "count(*) AS days", *(f"zeroifnull(sum({name})) AS {name}" for name in metrics)
    ).first()
    account_stats = daily_counts.groupBy("passenger_passport").agg(
        *(_aggregate_moments(name).alias(f"all_{name}") for name in metrics)
    )

    def is_spike(metric: str, min_count: int) -> Column:
        account_mean, stddev = _leave_one_out_stats_sql(f"all_{metric}", metric)
        baseline = f"coalesce({account_mean}, try_divide({totals[metric]} - {metric}, {totals.days} - 1), 0)"
        return F.expr(
            f"{metric} >= {min_count} AND {metric} > {baseline} + 4 * greatest(sqrt({baseline}), {stddev})"
        )

    flags = {"is_burst": is_spike("made", 5), "has_failures": is_spike("failed", 2)}
    flagged = (
        daily_counts.join(account_stats, "passenger_passport")
        .withColumns(flags)
        .filter("is_burst OR has_failures")
    )
    return flagged.select("passenger_passport", "booked_on", *flags)


def score_bookings(tables: Tables) -> DataFrame:
    """Return every booking with its ``anomaly_score`` (0 if no rule is triggered) and comma-separated ``reasons``."""
    bookings = materialize(_build_booking_features(tables))
    route_fares = bookings.groupBy("route_code", "is_premium").agg(
        _aggregate_moments("fare").alias("route")
    )
    lookups = [route_fares, _find_anomalous_days(bookings)]
    route_stats, anomalous_days = map_concurrently(
        bookings.sparkSession, materialize, lookups
    )
    birth_dates = tables["passenger"].selectExpr(
        "passport_number AS passenger_passport", "date_of_birth"
    )
    account_key = "passenger_passport"
    accounts = (
        bookings.groupBy(account_key)
        .agg(_aggregate_moments("fare").alias("account"))
        .join(birth_dates, account_key, "left")
    )

    enriched = bookings.join(route_stats, ["route_code", "is_premium"], "left").join(
        anomalous_days, [account_key, "booked_on"], "left"
    )
    enriched = salted_join(
        enriched,
        accounts,
        account_key,
        find_hot_keys(bookings, account_key),
        spread_by="booking_ref",
    )
    output_columns = ["booking_ref", "passenger_passport", "booked_at", "total_amount"]
    rule_exprs = [
        f"({condition}) IS TRUE AS {name}" for name, condition in ANOMALY_RULES.items()
    ]
    flags_df = materialize(enriched.selectExpr(*output_columns, *rule_exprs))

    weight_exprs = [
        f"ln((count(*) + 2) / (count_if({name}) + 1)) AS {name}"
        for name in ANOMALY_RULES
    ]
    weights = flags_df.selectExpr(*weight_exprs).first()
    score = " + ".join(f"IF({name}, {weights[name]}D, 0D)" for name in ANOMALY_RULES)
    reasons = ", ".join(f"IF({name}, '{name}', NULL)" for name in ANOMALY_RULES)
    return flags_df.selectExpr(
        *output_columns,
        f"{score} AS anomaly_score",
        f"concat_ws(',', {reasons}) AS reasons",
    )
