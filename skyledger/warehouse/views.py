"""Warehouse views over the operational tables, for running a warehouse report without a load."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.model import WAREHOUSE, Tables
from skyledger.operators.merge import with_defaults
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import LazyTables
from skyledger.warehouse.facts import SALE_IS_COMPLETE
from skyledger.warehouse.inputs import LoadInputs
from skyledger.warehouse.load import BUILDERS


def build_warehouse_views(
    source: Tables, load_date: date, materialized: Collection[str] = ()
) -> Tables:
    """Build lazy views equivalent to an initial load, with natural keys in place of surrogate keys.

    The views reuse the load's builders, so reports return the same results on views and loaded tables. Nothing is
    written except the tables in ``materialized``, which are computed once for reports that read them repeatedly.
    """

    def build_view(name: str) -> DataFrame:
        table = WAREHOUSE[name]
        df = BUILDERS[name](inputs)
        if name == "fact_ticket_sales":
            df = df.filter(SALE_IS_COMPLETE)
        if name == "bridge_ticket_service":
            df = df.filter("ticket_loaded")
        if table.generated_key:
            df = df.withColumn(table.generated_key, F.col(table.key[0]))
        df = with_defaults(df, table).select(table.columns)
        return materialize(df) if name in materialized else df

    inputs = LoadInputs(
        source,
        stored={},
        warehouse=LazyTables(WAREHOUSE, build_view),
        load_date=load_date,
    )
    return inputs.warehouse
