"""Load and refresh the warehouse. A load only appends new rows, so it is idempotent.

Each table gets one new folder with its new rows; existing rows and their surrogate keys are never rewritten. The new
rows are validated against the declared constraints, and then all tables are published atomically.

A refresh from a store is incremental. Each table records the source version it last processed, and each fact tracks
its pending rows, whose parent is still missing. Only pending rows and rows written since that version are processed.
Any other source, such as a plain data directory, has no history and is compared in full whenever it changes.
"""

import uuid
from collections.abc import Callable, Iterable
from datetime import date
from enum import StrEnum
from functools import partial
from operator import getitem

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import from_date_key
from skyledger.functions.keys import format_key
from skyledger.model import FLIGHT_KEY, WAREHOUSE, Rule, Table, Tables
from skyledger.model.table import MONEY, unconstrained_table
from skyledger.model.warehouse import (
    BRIDGE_TICKET_SERVICE,
    FACT_FLIGHT_PERFORMANCE,
    FACT_TICKET_SALES,
    FACT_TICKET_SERVICE,
    FACTS,
)
from skyledger.operators import constraints, gate, merge
from skyledger.session import map_concurrently, run_concurrently, with_settings
from skyledger.sources.store import Draft, Snapshot, TableStore
from skyledger.sources.tables import LazyTables
from skyledger.warehouse import dimensions, facts
from skyledger.warehouse.inputs import SOURCE_MAPPINGS, LoadInputs

BUILDERS: dict[str, Callable[[LoadInputs], DataFrame]] = {
    "dim_country": dimensions.dim_country,
    "dim_city": dimensions.dim_city,
    "dim_airport": dimensions.dim_airport,
    "dim_route": dimensions.dim_route,
    "dim_airline": dimensions.dim_airline,
    "dim_aircraft": dimensions.dim_aircraft,
    "dim_time": dimensions.dim_time,
    "dim_passenger": dimensions.dim_passenger,
    "dim_service": dimensions.dim_service,
    "fact_ticket_sales": facts.fact_ticket_sales,
    "fact_flight_performance": facts.fact_flight_performance,
    "bridge_ticket_service": facts.bridge_ticket_service,
    "fact_ticket_service": facts.fact_ticket_service,
}

REJECTED_LINKS = unconstrained_table(
    "rejected_service_links",
    ticket_number="string",
    service_code="string",
    quantity="smallint",
    price_paid=MONEY,
)
PENDING_TABLES = {
    name: SOURCE_MAPPINGS[name].tracking_table(f"waiting_for_{name}") for name in FACTS
}
WAREHOUSE_VIOLATIONS = unconstrained_table(
    "warehouse_violations", **constraints.VIOLATION_TYPES
)

# A strict load requires flight totals to fit smallint and decimal(10,2), for consumers that use those types.
STRICT_MEASURES = (
    Rule("range", "tickets_sold", "tickets_sold <= 32767"),
    Rule("range", "total_revenue", "total_revenue < 100000000"),
)

# A key validation task holds all its keys in memory. With the usual split size, a fact's keys would spill to disk.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


class Checks(StrEnum):
    """The validation level a load must pass before it is published.

    Service purchases whose ticket is not in the sales fact normally go to ``rejected_service_links`` and are retried
    by the next load. A strict load fails on them instead, and on flight totals that violate ``STRICT_MEASURES``.
    """

    CONSTRAINTS = "constraints"
    STRICT = "strict"


class WarehouseRejected(Exception):
    """The load violated constraints and no warehouse table changed. ``violations`` reads the published violations."""

    def __init__(self, snapshot: Snapshot):
        super().__init__(
            f"see {WAREHOUSE_VIOLATIONS.name} in version {snapshot.version} of {snapshot.store.root}"
        )
        self.violations = snapshot[WAREHOUSE_VIOLATIONS.name]


def reject_load(
    base: Snapshot, violations: DataFrame, load_date: date
) -> WarehouseRejected:
    """Publish only the load's violations and return the exception to raise."""
    draft = Draft(base)
    draft.replace(WAREHOUSE_VIOLATIONS, violations)
    return WarehouseRejected(
        draft.publish(job="rejected", load_date=load_date.isoformat())
    )


def with_ancestors(table_names: Iterable[str]) -> list[str]:
    """Return the named warehouse tables and their transitive dependencies, parents first."""
    required = set(table_names)
    if unknown := required - WAREHOUSE.keys():
        raise ValueError(f"not in the warehouse: {', '.join(sorted(unknown))}")
    if FACT_TICKET_SERVICE.name in required:
        required.add(BRIDGE_TICKET_SERVICE.name)
    for name, table in reversed(WAREHOUSE.items()):
        if name in required:
            required.update(fk.parent for fk in table.foreign_keys)
    return [name for name in WAREHOUSE if name in required]


def _get_changes_since(
    source: Tables, source_id: str, last_source_id: str, name: str
) -> DataFrame | None:
    if last_source_id == source_id:
        return source[name].filter("false")
    return (
        source.written_since(last_source_id, name)
        if isinstance(source, Snapshot)
        else None
    )


def _find_candidate_keys(source: Tables, source_id: str, warehouse: Snapshot) -> Tables:
    """Return the keys that may be missing from each table last loaded from this source or an earlier version of it."""
    candidates = {}
    for name, mapping in SOURCE_MAPPINGS.items():
        last_source_id = name in warehouse and warehouse.files[name].marks.get("source")
        if not (last_source_id and mapping.tracked_by and mapping.name in source):
            continue
        if (
            changes := _get_changes_since(
                source, source_id, last_source_id, mapping.name
            )
        ) is not None:
            keys = changes.select(*mapping.tracked_by)
            candidates[name] = (
                keys.union(warehouse[PENDING_TABLES[name].name])
                if name in PENDING_TABLES
                else keys
            )
    return candidates


class WarehouseLoad:
    """A single, resumable load attempt.

    If an earlier attempt with the same date and identical source files was interrupted, its completed tables are
    reused. Tables built from different versions of the source are never mixed.
    """

    def __init__(
        self,
        source: Tables,
        store: TableStore,
        load_date: date,
        checks: Checks = Checks.CONSTRAINTS,
    ):
        self._source_identity = getattr(source, "identity", None) or uuid.uuid4().hex
        self._checks, self._job = checks, f"load-{load_date}-{self._source_identity}"
        self.draft = store.draft()
        self.draft.create(*WAREHOUSE.values(), REJECTED_LINKS)
        self._written = self.draft.restore_progress(self._job)
        self._planned = set(self._written)
        self._failure: Exception | None = None
        # Accessing a table writes it, or blocks on the thread writing it. This enforces dependency order.
        self._loaded = LazyTables(WAREHOUSE, self._load_table)
        self._waiting = LazyTables(PENDING_TABLES, self._record_waiting)
        candidates = _find_candidate_keys(
            source, self._source_identity, self.draft.base
        )
        self._inputs = LoadInputs(
            source,
            self.draft.base.filled(),
            self._loaded,
            load_date,
            candidates,
            self._joined,
        )

    def write(self, table_names: Iterable[str] = WAREHOUSE) -> None:
        """Write the named tables and their ancestors concurrently. Each starts as soon as its parents are written."""
        table_names = with_ancestors(table_names)
        self._planned.update(table_names)
        map_concurrently(
            self.draft.store.spark, lambda name: self._loaded[name], table_names
        )

    def publish(self, **note) -> Snapshot:
        """Publish all written tables, or only the violations if there are any."""
        load_date = self._inputs.load_date
        table_names = self._written & WAREHOUSE.keys()
        pending_row_tasks = (
            partial(getitem, self._waiting, name)
            for name in table_names & PENDING_TABLES.keys()
        )
        violations, *_ = run_concurrently(
            self.draft.store.spark, self._violations, *pending_row_tasks
        )
        if violations:
            raise reject_load(self.draft.base, merge.union_all(violations), load_date)
        for name in table_names:
            self.draft.mark(name, source=self._source_identity)
        self.draft.reset(WAREHOUSE_VIOLATIONS)
        return self.draft.publish(job="load", load_date=load_date.isoformat(), **note)

    def _load_table(self, name: str) -> DataFrame:
        """Write a table unless it is already written. After a failure, no table is started or retried."""
        if self._failure:
            raise self._failure
        if name not in self._written:
            try:
                self._write_table(WAREHOUSE[name])
            except Exception as exc:
                self._failure = exc
                raise
            self._written.add(name)
        return self.draft[name]

    def _write_table(self, table: Table) -> None:
        df = BUILDERS[table.name](self._inputs)
        if table.generated_key:
            df = self.draft.with_new_keys(table, df)
        if table is BRIDGE_TICKET_SERVICE:
            self._write_bridge(df)
        elif table is FACT_TICKET_SALES and not self._inputs.is_refresh:
            self._write_first_sales(df)
        else:
            self.draft.append(table, df)
            self.draft.save_progress(self._job, table.name)

    def _write_first_sales(self, tickets: DataFrame) -> None:
        """Write the initial sales fact and its pending tickets in a single pass."""
        draft = self.draft
        fact = FACT_TICKET_SALES
        pending = PENDING_TABLES[FACT_TICKET_SALES.name]
        draft.reset(pending)
        draft.append_split(
            merge.conform_to_schema(tickets, fact),
            F.expr(facts.SALE_IS_COMPLETE),
            fact,
            pending,
        )
        if not draft.files[fact.name].folders:
            # Append an empty DataFrame so the next load is still treated as a refresh.
            draft.append(fact, draft[fact.name])
        folders = [*draft.files[fact.name].folders, *draft.files[pending.name].folders]
        draft.mark(fact.name, first_join=[fact.schema, folders])
        draft.save_progress(self._job, fact.name, pending.name)

    def _write_bridge(self, purchases: DataFrame) -> None:
        draft, bridge = self.draft, BRIDGE_TICKET_SERVICE
        draft.reset(REJECTED_LINKS)
        draft.append_split(purchases, purchases.ticket_loaded, bridge, REJECTED_LINKS)
        if not self._inputs.is_refresh:
            draft.mark(
                bridge.name,
                first_join=[purchases.schema.toDDL(), draft.files[bridge.name].folders],
            )
        draft.save_progress(self._job, bridge.name, REJECTED_LINKS.name)

    def _joined(self, table: Table) -> DataFrame | None:
        """Wait for a table's initial load and read back its join result. Never writes an unplanned table."""
        load, name = self._inputs, table.name
        if (
            load.is_refresh
            or name in load.stored
            or name in load.candidates
            or name not in self._planned
        ):
            return None
        self.write([name])
        join_metadata = self.draft.files[name].marks.get("first_join")
        return self.draft.store.read_folders(*join_metadata) if join_metadata else None

    def _record_waiting(self, name: str) -> DataFrame:
        if name != FACT_TICKET_SALES.name or self._joined(FACT_TICKET_SALES) is None:
            self.draft.replace(PENDING_TABLES[name], self._left_out(WAREHOUSE[name]))
        return self.draft[PENDING_TABLES[name].name]

    def _left_out(self, table: Table) -> DataFrame:
        """Return the rows still missing from a written fact table, reusing intermediate results where possible."""
        load = self._inputs
        bridge_name = BRIDGE_TICKET_SERVICE.name
        if table is BRIDGE_TICKET_SERVICE:
            missing_service = load.origin_rows(table).filter("service_key IS NULL")
            return missing_service.select(REJECTED_LINKS.columns).union(
                self.draft[REJECTED_LINKS.name]
            )
        appended = merge.hint_shuffle_hash(
            self.draft.appended_since(self.draft.base, table.name)
        )
        if table is FACT_TICKET_SERVICE and bridge_name in self._written:
            if not load.is_refresh and bridge_name not in load.stored:
                # An initial load writes the same purchases to the bridge and the fact.
                return self._waiting[bridge_name]
            return self._waiting[bridge_name].union(
                merge.filter_new_rows(load.new_links, appended, table.key).select(
                    "ticket_number"
                )
            )
        return merge.filter_new_rows(
            load.new_tickets if table is FACT_TICKET_SALES else load.unloaded(table),
            appended,
            table.key,
        )

    def _violations(self) -> list[DataFrame]:
        """Return the violations from each failed check.

        Existing rows are skipped: they were validated earlier and cannot share a key with a new row.
        """
        tables = [table for name, table in WAREHOUSE.items() if name in self._written]
        store = self.draft.store
        if not self._inputs.is_refresh:
            store = TableStore(
                with_settings(store.spark, _SMALL_SPLIT_SETTINGS), store.root
            )
        snapshot = Snapshot(store, self.draft.version, self.draft.files, {})
        appended = {
            table.name: snapshot.appended_since(self.draft.base, table.name)
            for table in tables
        }
        violations = []
        if self._checks == Checks.STRICT:
            flights = self.draft.appended_since(
                self.draft.base, FACT_FLIGHT_PERFORMANCE.name
            )
            strict_results = (
                _flight_overflow_violations(flights),
                _missing_ticket_violations(self.draft[REJECTED_LINKS.name]),
            )
            violations = [df for df in strict_results if not df.isEmpty()]
        if not gate.keeps_constraints(tables, appended, trusted=self._inputs.stored):
            violations.append(
                gate.find_constraint_violations(
                    tables, appended, trusted=self._inputs.stored
                )
            )
        return violations


def _flight_overflow_violations(flights: DataFrame) -> DataFrame:
    flights_with_date = flights.withColumn("scheduled_date", from_date_key("time_id"))
    invalid_rows = constraints.explode_faults(
        constraints.with_violations(flights_with_date, STRICT_MEASURES)
    )
    return constraints.to_violations(
        invalid_rows, FACT_FLIGHT_PERFORMANCE, format_key(FLIGHT_KEY), F.lit(None)
    )


def _missing_ticket_violations(purchases: DataFrame) -> DataFrame:
    invalid_rows = constraints.with_rule_labels(
        purchases, "missing_parent", "ticket_not_loaded"
    )
    purchase_key = format_key(["ticket_number", "service_code"])
    return constraints.to_violations(
        invalid_rows, BRIDGE_TICKET_SERVICE, purchase_key, purchases.ticket_number
    )


def load_warehouse(
    source: Tables,
    store: TableStore,
    load_date: date,
    table_names: Iterable[str] = WAREHOUSE,
    checks: Checks = Checks.CONSTRAINTS,
    **note,
) -> Snapshot:
    """Append new source rows to the named tables and their ancestors, creating the warehouse if needed."""
    load = WarehouseLoad(source, store, load_date, checks)
    load.write(table_names)
    return load.publish(**note)
