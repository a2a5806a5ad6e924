"""Business metric definitions shared by all reports. Monetary amounts always use decimal types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.dates import utc_date
from skyledger.model.table import MONEY_TOTAL


def is_active_ticket() -> Column:
    """Check whether a ticket counts as sold: not cancelled, regardless of payment or flight status."""
    return F.col("ticket_status") != "CANCELLED"


def is_operated() -> Column:
    return F.col("status") != "CANCELLED"


def is_delayed() -> Column:
    """Check whether a flight has positive ``delay_minutes``, regardless of its status."""
    return F.col("delay_minutes") > 0


def lead_days() -> Column:
    """Return the days from booking to flight, or 0 for bookings entered after the flight."""
    return F.greatest(F.datediff("scheduled_date", utc_date("booked_at")), F.lit(0))


def cast_to_total(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used for report totals, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def sum_amount(amount: Column | str, condition: Column | None = None) -> Column:
    """Return the exact sum of an amount over the rows matching ``condition``, or 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return cast_to_total(
        F.sum(amount if condition is None else F.when(condition, amount))
    )


def sales_totals() -> list[Column]:
    """Return the ``tickets_sold`` and ``total_revenue`` aggregates for ticket-level rows."""
    return [
        F.count("*").alias("tickets_sold"),
        sum_amount("price").alias("total_revenue"),
    ]


def rollup_sales_totals() -> list[Column]:
    """Return the ``tickets_sold`` and ``total_revenue`` aggregates for pre-aggregated rows."""
    return [
        F.zeroifnull(F.sum("tickets_sold")).alias("tickets_sold"),
        sum_amount("total_revenue").alias("total_revenue"),
    ]


def mean_amount(amount: Column, count: Column) -> Column:
    """Return the mean rounded to the cent, with ties rounded away from zero.

    Using ``avg`` would cause double rounding, because it keeps only six decimal places.
    """
    return F.round(amount / count, 2)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or null if the denominator is 0."""
    return F.try_divide(
        F.call_function("double", numerator), F.call_function("double", denominator)
    )
