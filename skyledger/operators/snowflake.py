"""Dimension lookups for the snowflake schema: natural keys to surrogate keys, and keys back to attributes.

No join hints are used: Spark broadcasts a dimension when its measured size allows, and shuffles it otherwise.
"""

from pyspark.sql import DataFrame

from skyledger.functions.dates import from_date_key, month_start
from skyledger.functions.measures import is_active_ticket
from skyledger.model import WAREHOUSE, Tables


def with_dimension_key(
    df: DataFrame,
    warehouse: Tables,
    dimension: str,
    natural_key: str,
    key: str | None = None,
) -> DataFrame:
    """Look up the dimension's surrogate key by ``natural_key`` and add it, dropping unmatched rows."""
    table = WAREHOUSE[dimension]
    lookup_df = (
        warehouse[dimension]
        .select(*table.key, table.generated_key)
        .toDF(natural_key, key or table.generated_key)
    )
    return df.join(lookup_df, natural_key)


def with_dimension_attributes(
    df: DataFrame,
    warehouse: Tables,
    dimension: str,
    *attributes: str,
    key: str | None = None,
) -> DataFrame:
    """Add dimension attributes by joining on ``key``. An attribute may be aliased with ``AS``."""
    table = WAREHOUSE[dimension]
    dimension_key = table.generated_key or table.key[0]
    key = key or dimension_key
    return df.join(
        warehouse[dimension].selectExpr(f"{dimension_key} AS {key}", *attributes), key
    )


def get_active_sales(warehouse: Tables) -> DataFrame:
    return warehouse["fact_ticket_sales"].filter(is_active_ticket())


def with_airline_code(df: DataFrame, warehouse: Tables) -> DataFrame:
    return with_dimension_attributes(
        df, warehouse, "dim_airline", "iata_code AS airline_code"
    ).drop("airline_key")


def with_flight_month(fact_df: DataFrame) -> DataFrame:
    return fact_df.withColumn("flight_month", month_start(from_date_key("time_id")))
