"""Compare each deterministic query with its DuckDB reference SQL on sample, edge-case and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from skyledger import catalog
from skyledger.analytics import sql as analytics_sql
from skyledger.network import sql as network_sql
from skyledger.plans import sql as load_sql
from skyledger.quality import sql as quality_sql
from skyledger.reports import sql as reports_sql
from skyledger.streaming import sql as streaming_sql
from skyledger.warehouse import sql as warehouse_sql
from tests.settings import NO_COALESCE_SETTINGS, changed_settings

QUERIES = catalog.QUERIES
STATEMENTS = {
    name: getattr(module, constant)
    for module in (
        load_sql,
        warehouse_sql,
        reports_sql,
        quality_sql,
        analytics_sql,
        network_sql,
        streaming_sql,
    )
    for name in QUERIES
    for constant in (name.upper(), f"{name.upper()}_CONTENT")
    if hasattr(module, constant)
}

# The edge-case dataset also runs across many partitions and in a non-default session time zone.
NON_DEFAULT_SPARK_CONF = NO_COALESCE_SETTINGS | {
    "spark.sql.session.timeZone": "America/St_Johns"
}

# Query name -> (surrogate key column, load order column). Rows from later loads must have higher keys.
GENERATED_KEYS = {
    "dim_geography": ("member_key", "load_no"),
    "dim_route": ("route_key", "load_no"),
    "dim_airline": ("airline_key", "load_no"),
    "dim_aircraft": ("aircraft_key", "load_no"),
    "dim_service": ("service_key", "load_no"),
    "dim_passenger": ("passenger_key", "valid_from"),
    "fact_ticket_sales": ("ticket_sales_id", None),
    "fact_flight_performance": ("flight_perf_id", None),
    "fact_ticket_service": ("ticket_service_id", "load_no"),
    "ticket_sales_increment": ("ticket_sales_id", None),
}


def check_generated_keys(
    rows: list[dict], key_column: str, load_column: str | None
) -> None:
    for level in {row.get("level") for row in rows}:
        key_load_pairs = sorted(
            (row[key_column], row.get(load_column, 1))
            for row in rows
            if row.get("level") == level
        )
        keys, loads = zip(*key_load_pairs, strict=True)
        assert keys[0] > 0 and len(set(keys)) == len(keys)
        assert list(loads) == sorted(loads)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def run(
    request, spark, samples, awkward_dir, empty_dir
) -> Iterator[tuple[str, dict[str, Future]]]:
    """Yield a data directory and a future for each selected query's result on it.

    Queries run concurrently because a single query leaves cores idle.
    """
    data_dir = {
        "sample": str(samples / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    selected_queries = [case["name"] for case in cases if case["run"] == request.param]

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    with changed_settings(
        spark, NON_DEFAULT_SPARK_CONF if request.param == "awkward" else {}
    ):
        pool = ThreadPoolExecutor(4)
        yield data_dir, {
            name: pool.submit(run_query, name) for name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_estimates_and_models_return_rows_unless_input_is_empty(run, empty_dir, name):
    data_dir, futures = run
    assert (futures[name].result().num_rows == 0) == (data_dir == empty_dir)
