"""Builders for small test tables. All names, passports, addresses and numbers are synthetic."""

from collections.abc import Iterable
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger.model import OPERATIONAL, Tables

DAY = date(2026, 3, 1)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


# One consistent default row per table. Tests override only the values that matter to them.
_DEFAULT_VALUES = {
    "country": ("XA", "Aland"),
    "city": ("AAA", "Aville", "XA"),
    "airport": ("AAA", "Aville Field", "AAA", "Etc/UTC"),
    "airline": ("A1", "Air One", "XA", True),
    "aircraft": ("XA-ONE", "Model 100", 100, 80, 10, 8, "A1"),
    "route": ("AAA-BBB", "AAA", "BBB", 500),
    "flight": (
        "A1100",
        DAY,
        "A1",
        "AAA-BBB",
        "XA-ONE",
        parse_utc("2026-03-01 08:00"),
        parse_utc("2026-03-01 09:00"),
        "ARRIVED",
        0,
    ),
    "passenger": (
        "P1",
        "Ann",
        "Ash",
        date(1990, 1, 1),
        "XA",
        "p1@mail.example",
        "+100",
        parse_utc("2025-01-01"),
    ),
    "booking": (
        "B1",
        "P1",
        "A1100",
        DAY,
        parse_utc("2026-01-10 12:00"),
        Decimal(100),
        "EUR",
        "PAID",
        "CARD",
    ),
    "ticket": ("T1", "B1", "1A", "ECONOMY", "YSAV", Decimal(100), 0, "USED"),
    "service": ("MEAL", "Hot meal", "MEAL", Decimal(15)),
    "ticket_service": ("T1", "MEAL", 2, Decimal(30)),
}
_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
}
_FEED_SCHEMA = pa.schema(
    {
        "line_id": pa.int64(),
        "delivery_date": pa.date32(),
        "table_name": pa.utf8(),
        "raw_line": pa.utf8(),
    }
)
_PLACE_SCHEMA = pa.schema(
    dict.fromkeys(
        ["place_code", "place_kind", "place_name", "country_code"], pa.string()
    )
)
_RATE_SCHEMA = pa.schema(
    {
        "currency": pa.string(),
        "rate_date": pa.date32(),
        "eur_per_unit": pa.decimal128(12, 6),
    }
)

FeedLine = tuple[date, str, str]


def make_row(name: str, **overrides) -> dict:
    defaults = dict(zip(OPERATIONAL[name].columns, _DEFAULT_VALUES[name], strict=True))
    assert overrides.keys() <= defaults.keys()
    return defaults | overrides


def make_single_sale(**overrides: list[dict]) -> dict[str, list[dict]]:
    """Build the rows for a single ticket sale with a meal, replacing any tables given in ``overrides``."""
    rows_by_table = {name: [make_row(name)] for name in OPERATIONAL}
    rows_by_table["airport"].append(
        make_row("airport", iata_code="BBB", airport_name="Beeton Field")
    )
    return rows_by_table | overrides


def make_csv_line(name: str, **overrides) -> str:
    """Build a row and serialize it as a CSV feed line."""

    def format_field(value) -> str:
        if isinstance(value, str) and (value == "" or set(value) & set('",\r\n')):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    row = make_row(name, **overrides)
    return ",".join(
        format_field(row[column]) for column in OPERATIONAL[name].delivered_columns
    )


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {
            field.name: _ARROW_TYPES[field.spark_type]
            for field in OPERATIONAL[name].fields
        }
    )
    return pa.Table.from_pylist(rows, schema)


def _tuples_to_arrow(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _make_feed_table(lines: Iterable[FeedLine]) -> pa.Table:
    """Build the feed table. Line IDs increase within a delivery but decrease across deliveries, so they alone
    do not give the arrival order."""
    rows = (
        (1000 * (10**6 - line[0].toordinal()) + index, *line)
        for index, line in enumerate(lines)
    )
    return _tuples_to_arrow(rows, _FEED_SCHEMA)


def make_table_dfs(spark: SparkSession, rows_by_table: dict[str, list[dict]]) -> Tables:
    return {
        name: spark.createDataFrame(_to_arrow_table(name, rows))
        for name, rows in rows_by_table.items()
    }


def make_feed_df(spark: SparkSession, lines: Iterable[FeedLine]) -> DataFrame:
    return spark.createDataFrame(_make_feed_table(lines))


def write_data_folder(
    folder: Path, rows_by_table: dict[str, list[dict]], lines: Iterable[FeedLine] = ()
) -> str:
    places = [
        (row["country_code"], "country", row["country_name"], None)
        for row in rows_by_table.get("country", [])
    ]
    places += [
        (row["city_code"], "city", row["city_name"], row["country_code"])
        for row in rows_by_table.get("city", [])
    ]
    tables = {
        name: _to_arrow_table(name, rows_by_table.get(name, []))
        for name in OPERATIONAL
        if name not in ("country", "city")
    }
    tables["exchange_rate"] = pa.Table.from_pylist(
        rows_by_table.get("exchange_rate", []), _RATE_SCHEMA
    )
    folder.mkdir(exist_ok=True)
    for name, table in (
        tables
        | {
            "place": _tuples_to_arrow(places, _PLACE_SCHEMA),
            "feed_line": _make_feed_table(lines),
        }
    ).items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_delivery(folder: Path, **lines_by_table: list[str]) -> str:
    """Write a delivery folder with one CSV file per given table and return its path."""
    folder.mkdir(parents=True)
    for name, lines in lines_by_table.items():
        header = ",".join(OPERATIONAL[name].delivered_columns)
        (folder / f"{name}.csv").write_text(
            "".join(f"{line}\n" for line in [header, *lines]), encoding="utf-8"
        )
    return str(folder)


def to_csv_lines(rows_by_table: dict[str, list[dict]]) -> dict[str, list[str]]:
    return {
        name: [make_csv_line(name, **row) for row in rows]
        for name, rows in rows_by_table.items()
    }
