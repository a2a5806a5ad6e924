"""Payment analytics: booking reconciliation, payment mix, deferred and at-risk revenue, and duplicate bookings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import month_start, utc_date
from skyledger.functions.measures import (
    cast_to_total,
    is_active_ticket,
    is_operated,
    ratio,
    rollup_sales_totals,
    sum_amount,
)
from skyledger.model import FLIGHT_KEY, Tables
from skyledger.operators.sales import (
    join_tickets_to_bookings,
    aggregate_sales_by_flight,
)
from skyledger.sources.scratch import materialize

# Accounts with at least this many bookings are treated as agencies, since no individual traveller books this often.
AGENCY_BOOKING_THRESHOLD = 200


def booking_amount_mismatches(tables: Tables) -> DataFrame:
    """Find bookings whose total differs from the sum of all their ticket prices, and paid bookings with no tickets."""
    ticket_totals = (
        tables["ticket"]
        .groupBy("booking_ref")
        .agg(F.count("*").alias("tickets"), F.sum("price").alias("priced"))
    )
    reconciliation = (
        tables["booking"]
        .join(ticket_totals, "booking_ref", "left")
        .withColumns(
            {
                "tickets": F.zeroifnull("tickets"),
                "ticket_total": cast_to_total("priced"),
            }
        )
        .withColumn(
            "difference", cast_to_total(F.col("total_amount") - F.col("ticket_total"))
        )
    )
    return reconciliation.filter(
        "IF(tickets > 0, difference != 0, payment_status = 'PAID')"
    ).selectExpr(
        "booking_ref",
        "total_amount",
        "tickets",
        "ticket_total",
        "difference",
        "IF(tickets > 0, 'amount', 'no_ticket') AS problem",
    )


def payment_mix(tables: Tables) -> DataFrame:
    """Aggregate booking amounts by UTC month, currency and payment method, pivoted on payment status."""
    status = F.col("payment_status")
    amounts = [
        sum_amount("total_amount", status == name).alias(f"{name.lower()}_amount")
        for name in ("PAID", "PENDING", "REFUNDED", "FAILED")
    ]
    failure_rate = ratio(F.count_if(status == "FAILED"), F.count("*"))
    return (
        tables["booking"]
        .groupBy(
            month_start(utc_date("booked_at")).alias("booked_month"),
            "currency",
            "payment_method",
        )
        .agg(
            F.count("*").alias("bookings"), *amounts, failure_rate.alias("failure_rate")
        )
    )


def unflown_revenue(tables: Tables) -> DataFrame:
    """Compute the month-end count and value of active tickets booked but not yet flown, by airline and currency.

    Only the booking month and flight month matter, so tickets are pre-aggregated by those months before being
    exploded to one row for each month end in between.
    """
    tickets = join_tickets_to_bookings(tables).withColumn(
        "booked_month", month_start(utc_date("booked_at"))
    )
    advance_tickets = tickets.filter(
        F.col("booked_month") < month_start("scheduled_date")
    )
    advance_sales = (
        aggregate_sales_by_flight(advance_tickets, "currency", "booked_month")
        .join(tables["flight"], FLIGHT_KEY)
        .groupBy(
            "airline_code",
            "currency",
            "booked_month",
            month_start("scheduled_date").alias("flight_month"),
        )
        .agg(*rollup_sales_totals())
    )
    open_months = F.expr(
        "sequence(booked_month, add_months(flight_month, -1), INTERVAL 1 MONTH)"
    )
    return (
        advance_sales.withColumn("month", F.explode(open_months))
        .groupBy(F.last_day("month").alias("month_end"), "airline_code", "currency")
        .agg(
            F.sum("tickets_sold").alias("open_tickets"),
            sum_amount("total_revenue").alias("open_amount"),
        )
    )


def revenue_at_risk(tables: Tables) -> DataFrame:
    """Split reported revenue, which includes all active tickets, into secure and at-risk categories.

    Returns one row per airline, flight month and currency. Tickets on cancelled flights count towards
    ``cancelled_flight_revenue`` regardless of payment status.
    """
    payment_status = F.col("payment_status")
    operated = is_operated()
    categories = {
        "secure_revenue": operated & (payment_status == "PAID"),
        "pending_revenue": operated & (payment_status == "PENDING"),
        "unpaid_revenue": operated & payment_status.isin("FAILED", "REFUNDED"),
        "cancelled_flight_revenue": ~operated,
    }
    return (
        aggregate_sales_by_flight(
            join_tickets_to_bookings(tables), "currency", "payment_status"
        )
        .join(tables["flight"], FLIGHT_KEY)
        .groupBy(
            "airline_code",
            month_start("scheduled_date").alias("flight_month"),
            "currency",
        )
        .agg(
            *rollup_sales_totals(),
            *(
                sum_amount("total_revenue", condition).alias(name)
                for name, condition in categories.items()
            ),
        )
        .withColumn(
            "share_at_risk",
            ratio(F.col("total_revenue") - F.col("secure_revenue"), "total_revenue"),
        )
    )


def duplicate_bookings(
    tables: Tables, agency_bookings: int = AGENCY_BOOKING_THRESHOLD
) -> DataFrame:
    """Find passports with active tickets on multiple bookings for the same flight, and report the earliest booking.

    ``surplus_tickets`` counts active tickets on the later bookings, whose seats are reserved but likely to go unused.
    This assumption does not hold for accounts flagged ``is_agency`` (at least ``agency_bookings`` bookings in total),
    since their tickets are for different travellers.
    """
    booking_counts = tables["booking"].groupBy("passenger_passport").count()
    agencies = materialize(booking_counts.filter(F.col("count") >= agency_bookings))
    ticket_counts = (
        tables["ticket"]
        .filter(is_active_ticket())
        .groupBy("booking_ref")
        .agg(F.count("*").alias("tickets"))
    )
    return (
        tables["booking"]
        .join(ticket_counts, "booking_ref")
        .groupBy("passenger_passport", *FLIGHT_KEY)
        .agg(
            F.count("*").alias("bookings"),
            F.sum("tickets").alias("tickets"),
            F.min(F.struct("booked_at", "booking_ref", "tickets")).alias("earliest"),
        )
        .filter("bookings > 1")
        .join(agencies, "passenger_passport", "left")
        .selectExpr(
            "passenger_passport",
            *FLIGHT_KEY,
            "bookings",
            "earliest.booking_ref AS first_booking_ref",
            "tickets - earliest.tickets AS surplus_tickets",
            "count IS NOT NULL AS is_agency",
        )
    )
