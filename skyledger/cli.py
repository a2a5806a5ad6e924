"""Load airline sales data, keep its warehouse up to date and report on it."""

import argparse
import json
import logging
import sys
from collections import ChainMap
from collections.abc import Callable, Collection, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from skyledger import catalog
from skyledger.functions.csv_fields import with_fractional_seconds
from skyledger.model import OPERATIONAL, WAREHOUSE, Tables
from skyledger.plans import chain, operational_load, setup, transfer
from skyledger.plans.load_audit import build_load_audit
from skyledger.plans.quarantine_load import load_with_quarantine
from skyledger.session import session_builder
from skyledger.sources.csv_files import list_deliveries, read_lines, read_records
from skyledger.sources.database import Database
from skyledger.sources.feed import read_feed
from skyledger.sources.store import Snapshot, TableStore
from skyledger.sources.tables import read_stored_tables
from skyledger.warehouse import load as warehouse_load
from skyledger.warehouse import restatement
from skyledger.warehouse.load import Checks
from skyledger.warehouse.passenger_history import (
    load_passenger_history,
    to_observations,
)

EXIT_REJECTED = 1


def _load_tables(spark: SparkSession, *folders: str) -> Tables:
    """The tables in the given folders, each of which is a store or a data folder."""
    return ChainMap(
        *(
            TableStore(spark, folder).latest() or read_stored_tables(spark, folder)
            for folder in folders
        )
    )


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.show, truncate=False)


def _get_csv_read_options(options: argparse.Namespace) -> dict:
    tables = [
        with_fractional_seconds(table) if options.fractional_seconds else table
        for table in OPERATIONAL.values()
    ]
    return {"tables": tables, "read": read_records if options.multiline else read_lines}


def _get_exit_code(snapshots: list[Snapshot]) -> int:
    for note in (snapshot.note for snapshot in snapshots):
        verdict = "rejected, see load_violations" if note["rejected"] else "applied"
        print(f"{note['delivery']}: {sum(note['lines_read'].values())} lines {verdict}")
    return (
        EXIT_REJECTED if any(snapshot.note["rejected"] for snapshot in snapshots) else 0
    )


def reset(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create a layer's tables, or make them empty."""
    tables = WAREHOUSE if options.layer == "warehouse" else OPERATIONAL
    setup.reset_tables(TableStore(spark, options.store), tables.values())


def adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start an operational store from the Parquet tables of a data folder, without copying them."""
    setup.bootstrap_store(
        TableStore(spark, options.store), options.data_dir, as_of=options.load_date
    )


def load_csv(spark: SparkSession, options: argparse.Namespace) -> int:
    """Upsert one folder of CSV files, all or nothing."""
    folders = (options.input_dir, options.store)
    return _get_exit_code(
        operational_load.load_folder(
            spark, *folders, options.load_time, **_get_csv_read_options(options)
        )
    )


def load_inbox(spark: SparkSession, options: argparse.Namespace) -> int:
    """Upsert every new delivery in a folder of dated folders."""
    deliveries = list_deliveries(spark, options.inbox)
    return _get_exit_code(
        operational_load.load_deliveries(
            TableStore(spark, options.store),
            deliveries,
            **_get_csv_read_options(options),
        )
    )


def catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a data folder's whole feed into its stored tables at once, quarantining bad lines singly."""
    stored = read_stored_tables(spark, options.data_dir)
    feed = read_feed(spark, options.data_dir)
    _write_or_show(
        load_with_quarantine(stored, feed, TableStore(spark, options.store)), options
    )


def audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show what each delivery did to each table."""
    _write_or_show(build_load_audit(TableStore(spark, options.store)), options)


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite the tables that have pending upserts as plain Parquet."""
    setup.compact_tables(TableStore(spark, options.store))


def extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the operational tables from the database that a JSON file of connection settings describes."""
    database = Database(**json.loads(Path(options.settings_file).read_text()))
    transfer.extract_tables(database, TableStore(spark, options.store))


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the operational tables as CSV files."""
    transfer.export_tables(_load_tables(spark, options.source), options.output_dir)


def restore(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the files of an export, all or nothing."""
    return _get_exit_code(
        transfer.restore_tables(
            spark, options.input_dir, options.store, options.load_time
        )
    )


def load_warehouse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the warehouse, or add the rows that it has not seen yet."""
    store = TableStore(spark, options.warehouse)
    warehouse_load.load_warehouse(
        _load_tables(spark, options.source),
        store,
        options.load_date,
        checks=options.checks,
    )


def restate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring the flight fact's statuses and totals up to date."""
    store = TableStore(spark, options.warehouse)
    restatement.restate_flight_fact(
        _load_tables(spark, options.source), store, options.load_date
    )


def load_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Record changed e-mails in the passenger history, closing the versions that they replace."""
    sightings = to_observations(
        _load_tables(spark, options.source)["passenger"], options.load_date
    )
    load_passenger_history(TableStore(spark, options.warehouse), sightings)


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder. It resumes where it last stopped."""
    job, schema = catalog.STREAMS[options.name]
    arriving = spark.readStream.schema(schema).parquet(
        options.input_dir, recursiveFileLookup=True
    )
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job(arriving, TableStore(spark, options.store)).trigger(
        **trigger
    ).start().awaitTermination()


def run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the whole chain: new deliveries, warehouse refreshes and the standard reports."""
    store = TableStore(spark, options.store)
    recorded = len(operational_load.delivery_history(store))
    chain.run_chain(
        spark,
        options.inbox,
        options.store,
        options.warehouse,
        options.report_dir,
        **_get_csv_read_options(options),
    )
    return _get_exit_code(operational_load.delivery_history(store)[recorded:])


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report or an analysis on loaded tables."""
    _write_or_show(
        catalog.REPORTS[options.name](_load_tables(spark, *options.folders)), options
    )


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a Spark SQL statement with the loaded tables as views."""
    for name, rows in _load_tables(spark, *options.folders).items():
        rows.createOrReplaceTempView(name)
    _write_or_show(spark.sql(options.statement), options)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job from start to end over a data folder, in scratch space."""
    _write_or_show(catalog.QUERIES[options.name](spark, options.data_dir), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    parser.add_argument(
        "--verbose",
        action="store_true",
        help="log every folder written and version published",
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    now = datetime.now(UTC)
    dated = argparse.ArgumentParser(add_help=False)
    dated.add_argument(
        "--load-date",
        type=date.fromisoformat,
        default=now.date(),
        help="default: today in UTC",
    )
    timed = argparse.ArgumentParser(add_help=False)
    timed.add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        default=now,
        help="names the load (default: now)",
    )
    csv = argparse.ArgumentParser(add_help=False)
    csv.add_argument(
        "--multiline",
        action="store_true",
        help="let quoted fields span lines, as standard CSV does",
    )
    csv.add_argument(
        "--fractional-seconds",
        action="store_true",
        help="accept times with up to six decimals",
    )
    shown = argparse.ArgumentParser(add_help=False)
    shown.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of printing it",
    )
    shown.add_argument(
        "--show",
        type=int,
        default=100,
        metavar="ROWS",
        help="how many rows to print (default: 100)",
    )

    def add(
        command: Callable,
        *paths: str,
        names: Collection[str] = (),
        options: Sequence[argparse.ArgumentParser] = (),
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        sub = commands.add_parser(
            name, help=purpose, description=purpose, parents=options
        )
        sub.set_defaults(command=command)
        if names:
            sub.add_argument(
                "name", choices=names, metavar="name", help="one of: %(choices)s"
            )
        for path in paths:
            sub.add_argument(path)
        return sub

    add(reset, "store").add_argument("layer", choices=["operational", "warehouse"])
    add(adopt, "data_dir", "store", options=[dated])
    add(load_csv, "input_dir", "store", options=[timed, csv])
    add(load_inbox, "inbox", "store", options=[csv])
    add(catch_up, "data_dir", "store", options=[shown])
    add(audit, "store", options=[shown])
    add(compact, "store")
    add(extract, "settings_file", "store")
    add(export, "source", "output_dir")
    add(restore, "input_dir", "store", options=[timed])
    add(load_warehouse, "source", "warehouse", options=[dated]).add_argument(
        "--checks",
        type=Checks,
        choices=list(Checks),
        default=Checks.CONSTRAINTS,
        help="strict also fails on services without a loaded ticket and on oversized flight totals",
    )
    add(restate, "source", "warehouse", options=[dated])
    add(load_history, "source", "warehouse", options=[dated])
    add(stream, "input_dir", "store", names=catalog.STREAMS).add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '1 minute' (default: stop when no file is left)",
    )
    add(run, "inbox", "store", "warehouse", "report_dir", options=[csv])
    add(sql, "statement", options=[shown]).add_argument("folders", nargs="+")
    add(report, names=catalog.REPORTS, options=[shown]).add_argument(
        "folders", nargs="+"
    )
    add(query, "data_dir", names=catalog.QUERIES, options=[shown])
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is ``REJECTED`` if data was refused."""
    options = _build_parser().parse_args(arguments)
    if options.verbose:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        return options.command(session_builder().getOrCreate(), options) or 0
    except warehouse_load.WarehouseRejected as rejection:
        print(f"the warehouse load was rejected: {rejection}", file=sys.stderr)
        return EXIT_REJECTED
