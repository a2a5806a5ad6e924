"""Parquet readers for the operational tables, and a general-purpose mapping of lazily loaded tables."""

import hashlib
import json
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextvars import Context
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.model import OPERATIONAL, Table, Tables
from skyledger.sources import filesystem

# Snapshot time of a data folder's stored tables. The feed contains everything delivered since.
STORED_AT = datetime(2026, 6, 1, tzinfo=UTC)
STORED_AS_OF = STORED_AT.date()

# Countries and cities share one stored table.
PLACE_KINDS = ("country", "city")
_PLACE_SCHEMA = (
    "place_code string, place_kind string, place_name string, country_code string"
)
_RATE_SCHEMA = "currency string, rate_date date, eur_per_unit decimal(12,6)"


class LazyTables(Mapping[str, DataFrame]):
    """A thread-safe mapping that loads each table once, on first access, so that jobs skip unused tables."""

    def __init__(self, names: Iterable[str], open_table: Callable[[str], DataFrame]):
        self._locks = {name: threading.Lock() for name in names}
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._opened:
                # Use a fresh context: the table is reused, so it must outlive the caller's scratch scope.
                self._opened[name] = Context().run(self._open_table, name)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._locks

    def __iter__(self) -> Iterator[str]:
        return iter(self._locks)

    def __len__(self) -> int:
        return len(self._locks)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.sql(
        f"SELECT shape.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS shape) WHERE false"
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a few rows of job metadata as a query plan literal, so that reading them needs no Python worker."""
    columns = create_empty_df(spark, schema).columns
    rows_json = json.dumps(
        [dict(zip(columns, row, strict=True)) for row in rows], default=str
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{schema}>>"))
    )


def stored_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _read_places(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    places = spark.read.schema(_PLACE_SCHEMA).parquet(stored_path(data_dir, "place"))
    columns = ["place_code", "place_name", "country_code"][: len(table.fields)]
    return (
        places.filter(places.place_kind == table.name)
        .select(columns)
        .toDF(*table.columns)
    )


class _DataFolder(LazyTables):
    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(OPERATIONAL, self._read)
        self._spark, self._data_dir = spark, data_dir

    def _read(self, name: str) -> DataFrame:
        if name in PLACE_KINDS:
            return _read_places(self._spark, self._data_dir, OPERATIONAL[name])
        return self._spark.read.schema(OPERATIONAL[name].schema).parquet(
            stored_path(self._data_dir, name)
        )

    @property
    def identity(self) -> str:
        """A fingerprint that is stable as long as the underlying files are unchanged."""
        names = ["place", *(name for name in OPERATIONAL if name not in PLACE_KINDS)]
        fingerprints = [
            filesystem.fingerprint_path(self._spark, stored_path(self._data_dir, name))
            for name in names
        ]
        return hashlib.sha256(json.dumps(fingerprints).encode()).hexdigest()


def read_stored_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Lazily read the twelve operational tables in ``data_dir`` with their declared schemas."""
    return _DataFolder(spark, data_dir)


def read_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(_RATE_SCHEMA).parquet(
        stored_path(data_dir, "exchange_rate")
    )
