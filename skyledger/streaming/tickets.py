"""Stream tickets into the ticket table and the sales fact. Each batch shuffles only rows that match its keys."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.measures import is_active_ticket, sum_amount
from skyledger.model import Tables
from skyledger.model.operational import TICKET
from skyledger.model.table import unconstrained_table
from skyledger.model.warehouse import FACT_TICKET_SALES
from skyledger.operators import gate, merge
from skyledger.operators.parse import is_valid
from skyledger.operators.snowflake import with_airline_code, with_flight_month
from skyledger.plans.quarantine_load import QUARANTINE
from skyledger.sources.feed import LINE_ORDER, parse_feed
from skyledger.sources.scratch import materialize
from skyledger.sources.store import Draft, TableStore, read_prefiltered
from skyledger.streaming.sink import write_stream_to_store
from skyledger.warehouse.facts import build_sales_facts
from skyledger.warehouse.inputs import LoadInputs
from skyledger.warehouse.load import reject_load

# The last line applied to each ticket. Stored separately so other jobs can upsert tickets without affecting this one.
TICKET_OFFSETS = unconstrained_table(
    "ticket_positions",
    TICKET.key,
    ticket_number="string",
    delivery_date="date",
    line_id="bigint",
)


def upsert_tickets(feed: DataFrame, store: TableStore) -> DataStreamWriter:
    """Upsert the latest valid line per key into ``ticket``, regardless of arrival order.

    Invalid lines go to ``quarantine``. The store may be new, or an operational store that already has tickets.
    """

    def apply_batch(batch_df: DataFrame, draft: Draft) -> None:
        draft.create(TICKET_OFFSETS)
        parsed = materialize(parse_feed(batch_df, TICKET))
        draft.append(QUARANTINE, parsed.filter(~is_valid()))
        latest = merge.latest(
            parsed.filter(is_valid()).select(*LINE_ORDER, *TICKET.columns),
            TICKET.key,
            LINE_ORDER,
        )
        offsets = read_prefiltered(draft, TICKET_OFFSETS.name, parsed, TICKET.key).toDF(
            "written", "last_date", "last_line"
        )
        is_stale = F.expr(
            "ticket_number = written AND (delivery_date, line_id) <= (last_date, last_line)"
        )
        updates = materialize(latest.join(offsets, is_stale, "left_anti"))
        draft.upsert(TICKET, updates)
        draft.upsert(TICKET_OFFSETS, updates)

    return write_stream_to_store(feed, store, "ticket_upsert", apply_batch)


def tickets_with_last_line(tables: Tables) -> DataFrame:
    """Return every ticket with the ``last_line_id`` that the stream applied to it, or null if there was none."""
    offsets = tables[TICKET_OFFSETS.name].selectExpr(
        "ticket_number", "line_id AS last_line_id"
    )
    return tables[TICKET.name].join(offsets, "ticket_number", "left")


def append_sales(
    tickets: DataFrame, source: Tables, warehouse: TableStore, load_date: date
) -> DataStreamWriter:
    """Append streaming tickets to the sales fact of a warehouse whose dimensions are loaded from ``source``.

    Tickets already in the fact table are skipped. New rows are validated against the same constraints as in a batch
    load, and a micro-batch that fails validation stops the stream.
    """
    fact = FACT_TICKET_SALES

    def apply_batch(batch_df: DataFrame, draft: Draft) -> None:
        batch_df = batch_df.select(
            *(column for column in TICKET.columns if column in fact.columns)
        )
        # Deduplication and the join against the stored facts share one shuffle and one sort.
        deduplicated = batch_df.repartition(*TICKET.key).dropDuplicates(TICKET.key)
        stored = draft.base.filled()
        new_tickets = materialize(
            merge.filter_new_rows(
                deduplicated,
                read_prefiltered(draft, fact.name, batch_df, fact.key),
                fact.key,
            )
        )
        draft.append(
            fact,
            draft.with_new_keys(
                fact,
                build_sales_facts(
                    new_tickets, LoadInputs(source, stored, draft, load_date)
                ),
            ),
        )
        appended = {fact.name: draft.appended_since(draft.base, fact.name)}
        if not gate.keeps_constraints([fact], appended, trusted=stored):
            raise reject_load(
                draft.base,
                gate.find_constraint_violations([fact], appended, trusted=stored),
                load_date,
            )

    return write_stream_to_store(tickets, warehouse, "sales_fact", apply_batch)


def aggregate_sales_by_airline_and_month(warehouse: Tables) -> DataFrame:
    """Count sales fact rows and active tickets, and sum active ticket revenue, per airline and flight month."""
    totals = (
        with_flight_month(warehouse[FACT_TICKET_SALES.name])
        .groupBy("airline_key", "flight_month")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_if(is_active_ticket()).alias("tickets_sold"),
            sum_amount("price", is_active_ticket()).alias("total_revenue"),
        )
    )
    return with_airline_code(totals, warehouse).select(
        "airline_code", *totals.columns[1:]
    )
