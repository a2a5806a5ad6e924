"""Source-to-warehouse reconciliation: dropped rows, control totals and stale values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import from_date_key, month_start
from skyledger.functions.measures import is_active_ticket, sum_amount
from skyledger.model import FLIGHT_KEY, OPERATIONAL, WAREHOUSE, Tables
from skyledger.operators.merge import latest, hint_shuffle_hash, union_all
from skyledger.operators.snowflake import with_dimension_attributes
from skyledger.session import map_concurrently

# A flight's parent tables and their foreign key columns. If several parents are missing, the first is reported.
_FLIGHT_PARENTS = {
    "route": "route_code",
    "airline": "airline_code",
    "aircraft": "tail_number",
}

# Columns that the sales fact copies from the ticket and its booking.
_TICKET_VALUES = ("booking_ref", "cabin_class", "price", "baggage_kg", "ticket_status")
_BOOKING_VALUES = ("scheduled_date", "payment_method", "payment_status")

# Operational tables whose dimension rows are not updated after insertion.
_DIMENSION_SOURCES = (
    "country",
    "city",
    "airport",
    "route",
    "airline",
    "aircraft",
    "service",
    "passenger",
)


def find_dropped_tickets(source: Tables, warehouse: Tables) -> DataFrame:
    """Return tickets that cannot be loaded into the sales fact, with the first missing parent as ``reason``."""
    flights = source["flight"]
    for parent, join_key in _FLIGHT_PARENTS.items():
        dimension = WAREHOUSE[f"dim_{parent}"]
        loaded_keys = warehouse[dimension.name].selectExpr(
            f"{dimension.key[0]} AS {join_key}", f"true AS has_{parent}"
        )
        flights = flights.join(loaded_keys, join_key, "left")
    passengers = source["passenger"].selectExpr(
        "passport_number AS passenger_passport", "true AS has_passenger"
    )
    bookings = (
        source["booking"]
        .withColumn("has_booking", F.lit(True))
        .join(flights.withColumn("has_flight", F.lit(True)), FLIGHT_KEY, "left")
        .join(passengers, "passenger_passport", "left")
    )
    parents = ("booking", "flight", "passenger", *_FLIGHT_PARENTS)
    reason = F.coalesce(
        *(F.when(F.isnull(f"has_{parent}"), parent) for parent in parents)
    )
    tickets = (
        source["ticket"]
        .join(bookings, "booking_ref", "left")
        .withColumn("reason", reason)
    )
    return tickets.filter("reason IS NOT NULL").select(
        "ticket_number", "booking_ref", "ticket_status", "price", "reason"
    )


def reconcile_monthly_sales(source: Tables, warehouse: Tables) -> DataFrame:
    """Return active ticket counts and revenue per flight month for the source, flight fact and sales fact."""
    flight_date = from_date_key("time_id")
    unit_count = F.lit(1)
    flights = warehouse["fact_flight_performance"].filter("tickets_sold > 0")
    ticket_bookings = source["ticket"].join(
        hint_shuffle_hash(source["booking"]), "booking_ref"
    )
    layers = {
        "source": ticket_bookings.filter(is_active_ticket()).select(
            "scheduled_date", unit_count, "price"
        ),
        "flight_fact": flights.select(flight_date, "tickets_sold", "total_revenue"),
        "sales_fact": warehouse["fact_ticket_sales"]
        .filter(is_active_ticket())
        .select(flight_date, unit_count, "price"),
    }
    sales = union_all(
        df.toDF("day", "tickets", "revenue").withColumn("layer", F.lit(name))
        for name, df in layers.items()
    )
    agg_exprs = []
    for name in layers:
        agg_exprs.append(
            F.sum(F.when(sales.layer == name, sales.tickets).otherwise(0)).alias(
                f"{name}_tickets"
            )
        )
        agg_exprs.append(
            sum_amount("revenue", sales.layer == name).alias(f"{name}_revenue")
        )
    is_balanced = F.expr(
        "source_tickets = flight_fact_tickets AND flight_fact_tickets = sales_fact_tickets"
    )
    return (
        sales.groupBy(month_start("day").alias("flight_month"))
        .agg(*agg_exprs)
        .withColumn("balanced", is_balanced)
    )


def _diff_columns(
    warehouse_df: DataFrame, source_df: DataFrame, join_key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per key and mismatched column, with the warehouse and source values as strings."""
    values = F.struct(*columns)
    joined = warehouse_df.select(join_key, values.alias("loaded")).join(
        source_df.select(join_key, values.alias("now")), join_key
    )
    value_pairs_sql = ", ".join(
        f"struct('{name}' AS column_name, string(loaded.{name}) AS warehouse_value, string(now.{name}) AS source_value)"
        for name in columns
    )
    unpivoted = joined.filter("loaded != now").selectExpr(
        join_key, f"inline(array({value_pairs_sql}))"
    )
    return unpivoted.filter("NOT warehouse_value <=> source_value")


def find_stale_sales(source: Tables, warehouse: Tables) -> DataFrame:
    """Return one row per sales fact and copied column whose source value has changed since the load."""
    facts = warehouse["fact_ticket_sales"].withColumn(
        "scheduled_date", from_date_key("time_id")
    )
    tickets = source["ticket"].join(source["booking"], "booking_ref", "left")
    return _diff_columns(
        facts, tickets, "ticket_number", (*_TICKET_VALUES, *_BOOKING_VALUES)
    )


def _get_dimension_members(warehouse: Tables, table_name: str) -> DataFrame:
    """Return dimension members with their parents' natural keys, keeping only the latest version of each passenger."""
    table = OPERATIONAL[table_name]
    dimension = WAREHOUSE[f"dim_{table_name}"]
    members = warehouse[dimension.name]
    if dimension.key != table.key:
        members = latest(members, table.key, [dimension.generated_key])
    # A dimension has either none of its source table's foreign keys or all of them, in the same order.
    for dimension_fk, source_fk in zip(dimension.foreign_keys, table.foreign_keys):
        natural_key_expr = f"{source_fk.parent_columns[0]} AS {source_fk.columns[0]}"
        members = with_dimension_attributes(
            members,
            warehouse,
            dimension_fk.parent,
            natural_key_expr,
            key=dimension_fk.columns[0],
        )
    return members


def find_stale_members(source: Tables, warehouse: Tables) -> DataFrame:
    """Return one row per dimension member and attribute or parent reference changed in the source since the load."""

    def diff_dimension(table_name: str) -> DataFrame:
        table = OPERATIONAL[table_name]
        members = _get_dimension_members(warehouse, table_name)
        (natural_key,) = table.key
        attributes = [
            column
            for column in table.delivered_columns
            if column in members.columns and column != natural_key
        ]
        mismatches = _diff_columns(members, source[table_name], natural_key, attributes)
        return mismatches.withColumnRenamed(natural_key, "code").selectExpr(
            f"'dim_{table_name}' AS table_name", "*"
        )

    return union_all(
        map_concurrently(
            warehouse["dim_country"].sparkSession, diff_dimension, _DIMENSION_SOURCES
        )
    )
