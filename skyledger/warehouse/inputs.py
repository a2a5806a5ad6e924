"""Source mappings and inputs for building the new rows of a warehouse table."""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from skyledger.functions.dates import to_date_key, from_date_key
from skyledger.model import FLIGHT_KEY, OPERATIONAL, Table, Tables
from skyledger.model.warehouse import FACT_TICKET_SALES, FACT_TICKET_SERVICE
from skyledger.operators.key_filter import apply_bloom_filter
from skyledger.operators.merge import filter_new_rows
from skyledger.sources.scratch import materialize
from skyledger.sources.store import read_prefiltered


def _with_time_id(flights: DataFrame, warehouse: Tables) -> DataFrame:
    return flights.withColumn("time_id", to_date_key("scheduled_date"))


def _with_service_key(purchases: DataFrame, warehouse: Tables) -> DataFrame:
    return purchases.join(
        warehouse["dim_service"].select("service_code", "service_key"),
        "service_code",
        "left",
    )


@dataclass(frozen=True)
class SourceMapping:
    """The operational table that a warehouse table is loaded from.

    ``keyed`` adds any of the warehouse table's key columns that the source lacks. A refresh selects candidate rows by
    the ``tracked_by`` columns. Tables that do not grow have no such columns and are compared in full.
    """

    name: str
    tracked_by: tuple[str, ...] = ()
    keyed: Callable[[DataFrame, Tables], DataFrame] = lambda df, warehouse: df

    def tracking_table(self, name: str) -> Table:
        return Table(
            name,
            tuple(
                column
                for column in OPERATIONAL[self.name].fields
                if column.name in self.tracked_by
            ),
        )


_FLIGHT_SOURCE = SourceMapping("flight", tuple(FLIGHT_KEY), _with_time_id)
_SERVICE_LINK_SOURCE = SourceMapping(
    "ticket_service", ("ticket_number",), _with_service_key
)
SOURCE_MAPPINGS = {
    "dim_country": SourceMapping("country"),
    "dim_city": SourceMapping("city"),
    "dim_airport": SourceMapping("airport"),
    "dim_route": SourceMapping("route"),
    "dim_airline": SourceMapping("airline"),
    "dim_aircraft": SourceMapping("aircraft"),
    "dim_service": SourceMapping("service"),
    "dim_time": _FLIGHT_SOURCE,
    "dim_passenger": SourceMapping("passenger", ("passport_number",)),
    "fact_ticket_sales": SourceMapping("ticket", ("ticket_number",)),
    "fact_flight_performance": _FLIGHT_SOURCE,
    "bridge_ticket_service": _SERVICE_LINK_SOURCE,
    "fact_ticket_service": _SERVICE_LINK_SOURCE,
}


@dataclass
class LoadInputs:
    """Inputs to one load: the operational ``source`` and the warehouse state before and during the load.

    ``stored`` holds only the tables written by earlier loads. ``warehouse`` is used for parent lookups, so it includes
    the rows added by this load. If a table has ``candidates``, only rows with those keys can be missing from it.
    ``joined`` reads back a table's join result from an initial load, or returns None if there is none to reuse.
    """

    source: Tables
    stored: Tables
    warehouse: Tables
    load_date: date
    candidates: Tables = field(default_factory=dict)
    joined: Callable[[Table], DataFrame | None] = lambda table: None

    def origin_rows(self, table: Table) -> DataFrame:
        """Return the source rows that may be missing from the table."""
        mapping = SOURCE_MAPPINGS[table.name]
        if table.name not in self.candidates:
            return mapping.keyed(self.source[mapping.name], self.warehouse)
        df = read_prefiltered(
            self.source, mapping.name, self.candidates[table.name], mapping.tracked_by
        )
        return mapping.keyed(df, self.warehouse)

    def among_candidates(self, df: DataFrame, table: Table) -> DataFrame:
        if table.name not in self.candidates:
            return df
        tracking_columns = SOURCE_MAPPINGS[table.name].tracked_by
        if "scheduled_date" in tracking_columns:
            df = df.withColumn("scheduled_date", from_date_key("time_id"))
        return apply_bloom_filter(df, self.candidates[table.name], tracking_columns)

    def only_new(self, df: DataFrame, table: Table) -> DataFrame:
        """Drop candidate rows whose key already exists in the table. This makes the load idempotent."""
        if table.name not in self.stored:
            return df
        return filter_new_rows(
            df, self.among_candidates(self.stored[table.name], table), table.key
        )

    def unloaded(self, table: Table) -> DataFrame:
        """Return the source rows not yet loaded into the table."""
        return self.only_new(self.origin_rows(table), table)

    @cached_property
    def new_tickets(self) -> DataFrame:
        """Tickets not yet in the sales fact. A refresh materializes them so they are computed only once."""
        tickets = self.unloaded(FACT_TICKET_SALES)
        return materialize(tickets) if self.is_refresh else tickets

    @cached_property
    def new_links(self) -> DataFrame:
        """Materialized bridge rows that are not yet in the service fact."""
        purchases = self.among_candidates(
            self.warehouse["bridge_ticket_service"], FACT_TICKET_SERVICE
        )
        return materialize(self.only_new(purchases, FACT_TICKET_SERVICE))

    @property
    def is_refresh(self) -> bool:
        return "fact_ticket_sales" in self.stored
