"""Revenue converted to euros. The other reports sum prices without currency conversion."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import utc_date
from skyledger.functions.measures import sum_amount
from skyledger.model import Tables
from skyledger.operators.snowflake import get_active_sales, with_dimension_attributes
from skyledger.sources.scratch import materialize

BASE_CURRENCY = "EUR"


def get_rates_as_of(currency_dates: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the latest valid quote as of each ``currency`` and ``day`` as ``rate``, with no lookback limit.

    Dates and quotes are unioned and forward-filled per currency to avoid a range join. Each window partition holds
    at most one row per calendar day.
    """
    valid_quotes = quotes.filter("eur_per_unit > 0").selectExpr(
        "currency", "rate_date AS day", "eur_per_unit"
    )
    daily_groups = currency_dates.unionByName(
        valid_quotes, allowMissingColumns=True
    ).groupBy("currency", "day")
    latest_quote = F.last("quote", ignorenulls=True).over(
        Window.partitionBy("currency").orderBy("day")
    )
    rate = F.when(F.col("currency") == BASE_CURRENCY, 1).otherwise(latest_quote)
    return daily_groups.agg(F.max("eur_per_unit").alias("quote")).select(
        "currency", "day", rate.alias("rate")
    )


def monthly_revenue_in_euros(
    warehouse: Tables, bookings: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return active ticket counts and revenue in euros per flight month.

    Each price is converted at its booking date's rate and rounded to the cent. Tickets with no rate as of that date
    are counted in ``tickets_unconverted`` and excluded from revenue.
    """
    currency = F.translate("currency", ascii_lowercase, ascii_uppercase).alias(
        "currency"
    )
    booking_currencies = bookings.select(
        "booking_ref", currency, utc_date("booked_at").alias("day")
    )
    rates = materialize(get_rates_as_of(booking_currencies.drop("booking_ref"), quotes))
    sales_with_rates = (
        get_active_sales(warehouse)
        .join(booking_currencies, "booking_ref")
        .join(rates, ["currency", "day"])
    )
    daily_totals = sales_with_rates.groupBy("time_id").agg(
        F.count("*").alias("sold"),
        F.count_if(F.isnull("rate")).alias("unconverted"),
        sum_amount(F.round(F.col("price") * F.col("rate"), 2)).alias("euros"),
    )
    month_cols = ["year", "month_num", "month_name"]
    monthly_groups = with_dimension_attributes(
        daily_totals, warehouse, "dim_time", *month_cols
    ).groupBy(month_cols)
    return monthly_groups.agg(
        F.sum("sold").alias("tickets_sold"),
        F.sum("unconverted").alias("tickets_unconverted"),
        sum_amount("euros").alias("revenue_eur"),
    ).orderBy("year", "month_num")
