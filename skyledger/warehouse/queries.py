"""Queries that run warehouse loads from a data folder into scratch stores.

An initial load reads the stored tables. A refresh reads them with the feed's valid lines upserted. Results are
read back from the written tables, with surrogate keys resolved to natural keys.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.measures import sum_amount
from skyledger.model import WAREHOUSE, Tables
from skyledger.model.warehouse import (
    DIMENSIONS,
    FACT_FLIGHT_PERFORMANCE,
    PASSENGER_HISTORY,
)
from skyledger.operators.key_filter import apply_bloom_filter
from skyledger.operators.merge import hint_shuffle_hash, union_all, with_change_kind
from skyledger.operators.skew import find_hot_keys, salted_join
from skyledger.operators.snowflake import with_dimension_attributes
from skyledger.sources.feed import merge_feed_into_tables, read_feed
from skyledger.sources.scratch import materialize
from skyledger.sources.store import Snapshot, TableStore, create_scratch_store
from skyledger.sources.tables import STORED_AS_OF, create_empty_df, read_stored_tables
from skyledger.warehouse import load as warehouse_load
from skyledger.warehouse import passenger_history as history
from skyledger.warehouse.load import (
    WAREHOUSE_VIOLATIONS,
    Checks,
    WarehouseLoad,
    WarehouseRejected,
)
from skyledger.warehouse.restatement import RESTATED_COLUMNS, restate_flight_fact
from skyledger.warehouse.trial import (
    run_initial_load,
    load_and_refresh,
    build_source_snapshots,
)


def _load_full_warehouse(
    spark: SparkSession, data_dir: str, checks: Checks = Checks.CONSTRAINTS
) -> Snapshot:
    store = create_scratch_store(spark, "warehouse")
    return warehouse_load.load_warehouse(
        read_stored_tables(spark, data_dir), store, STORED_AS_OF, checks=checks
    )


def _with_load_no(first: Snapshot, refreshed: Snapshot, name: str) -> DataFrame:
    loads = enumerate([first[name], refreshed.appended_since(first, name)], start=1)
    return union_all(df.withColumn("load_no", F.lit(load_no)) for load_no, df in loads)


def _with_flight_codes(facts: DataFrame, warehouse: Tables) -> DataFrame:
    facts = with_dimension_attributes(facts, warehouse, "dim_route", "route_code")
    facts = with_dimension_attributes(
        facts, warehouse, "dim_airline", "iata_code AS airline_code"
    )
    return with_dimension_attributes(facts, warehouse, "dim_aircraft", "tail_number")


def _with_passenger(
    facts: DataFrame, warehouse: Tables, columns: Iterable[str] = ("passport_number",)
) -> DataFrame:
    passengers = hint_shuffle_hash(
        warehouse["dim_passenger"].select("passenger_key", *columns)
    )
    return salted_join(
        facts,
        passengers,
        "passenger_key",
        find_hot_keys(facts, "passenger_key"),
        "ticket_number",
    )


def resume_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: stop a load after the sales fact, resume from disk, and aggregate the facts by day."""
    source = read_stored_tables(spark, data_dir)
    store = create_scratch_store(spark, "warehouse")
    WarehouseLoad(source, store, STORED_AS_OF).write([*DIMENSIONS, "fact_ticket_sales"])
    warehouse = warehouse_load.load_warehouse(
        source, TableStore(spark, store.root), STORED_AS_OF
    )

    amount_exprs = {
        "dim_time": "0",
        "fact_flight_performance": "0",
        "fact_ticket_sales": "price",
        "fact_ticket_service": "price_paid",
    }
    combined = union_all(
        warehouse[name].selectExpr(
            "time_id", f"'{name}' AS origin", f"{amount_expr} AS amount"
        )
        for name, amount_expr in amount_exprs.items()
    )
    is_ticket = combined.origin == "fact_ticket_sales"
    is_service = combined.origin == "fact_ticket_service"
    return combined.groupBy("time_id").agg(
        F.count_if(combined.origin == "fact_flight_performance").alias("flights"),
        F.count_if(is_ticket).alias("tickets"),
        F.count_if(is_service).alias("service_rows"),
        sum_amount("amount", is_ticket).alias("ticket_amount"),
        sum_amount("amount", is_service).alias("service_amount"),
    )


def check_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict load and return the violations that block publishing. An empty result means it was published."""
    try:
        violations = _load_full_warehouse(spark, data_dir, Checks.STRICT)[
            WAREHOUSE_VIOLATIONS.name
        ]
    except WarehouseRejected as exc:
        violations = exc.violations
    return violations.select("table_name", "rule_name", "row_key")


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and refresh the country, city and airport dimensions, and list their members with their parents."""
    initial, refreshed = load_and_refresh(spark, data_dir, "dim_airport")

    def get_members(level: str, parent: str | None = None) -> DataFrame:
        table = WAREHOUSE[f"dim_{level}"]
        df = _with_load_no(initial, refreshed, table.name).selectExpr(
            f"'{level}' AS level",
            f"{table.key[0]} AS code",
            f"{table.generated_key} AS member_key",
            f"{level}_name AS name",
            f"{parent}_key" if parent else "string(NULL) AS parent_code",
            "load_no",
        )
        return (
            with_dimension_attributes(
                df, refreshed, f"dim_{parent}", f"{parent}_code AS parent_code"
            )
            if parent
            else df
        )

    levels = [
        get_members("country"),
        get_members("city", "country"),
        get_members("airport", "city"),
    ]
    return union_all(
        df.select("level", "code", "member_key", "name", "parent_code", "load_no")
        for df in levels
    )


def dim_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and refresh the route dimension, which references the airport dimension as origin and destination."""
    initial, refreshed = load_and_refresh(spark, data_dir, "dim_route")
    routes = _with_load_no(initial, refreshed, "dim_route")
    for role in ("origin_airport", "destination_airport"):
        routes = with_dimension_attributes(
            routes, refreshed, "dim_airport", f"iata_code AS {role}", key=f"{role}_key"
        )
    return routes.select(
        "route_key",
        "route_code",
        "origin_airport",
        "destination_airport",
        "distance_km",
        "load_no",
    )


def dim_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and refresh the airline dimension with each airline's home country."""
    initial, refreshed = load_and_refresh(spark, data_dir, "dim_airline")
    airlines = _with_load_no(initial, refreshed, "dim_airline")
    return with_dimension_attributes(
        airlines, refreshed, "dim_country", "country_code", "country_name"
    ).select(
        "airline_key",
        "iata_code",
        "airline_name",
        "country_code",
        "country_name",
        "load_no",
    )


def dim_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and refresh the aircraft dimension."""
    return _with_load_no(
        *load_and_refresh(spark, data_dir, "dim_aircraft"), "dim_aircraft"
    )


def dim_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and refresh the dimension of add-on services."""
    return _with_load_no(
        *load_and_refresh(spark, data_dir, "dim_service"), "dim_service"
    )


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and refresh the time dimension, which has one row per flight date."""
    _, refreshed = load_and_refresh(spark, data_dir, "dim_time")
    return refreshed["dim_time"]


def dim_passenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the passenger dimension, then backfill a version for each new passport and e-mail pair in the feed."""
    initial = run_initial_load(spark, data_dir, "dim_passenger")
    observations = history.get_feed_observations(read_feed(spark, data_dir))
    return history.backfill_passenger_dimension(initial.store, observations)[
        "dim_passenger"
    ]


def passenger_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 passenger history, in which an e-mail change expires the previous version."""
    store = create_scratch_store(spark, "warehouse")
    passengers = read_stored_tables(spark, data_dir)["passenger"]
    history.load_passenger_history(
        store, history.to_observations(passengers, STORED_AS_OF)
    )
    feed_observations = materialize(
        history.get_feed_observations(read_feed(spark, data_dir))
    )
    return history.load_passenger_history(store, feed_observations)[
        PASSENGER_HISTORY.name
    ]


def booking_passenger_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every booking, stored or from the feed, to the passenger version valid as of its booking date."""
    stored = read_stored_tables(spark, data_dir)
    feed = read_feed(spark, data_dir)
    observations = history.to_observations(stored["passenger"], STORED_AS_OF).union(
        history.get_feed_observations(feed)
    )
    versions = history.compute_history_changes(
        create_empty_df(spark, PASSENGER_HISTORY.schema), observations
    )
    return history.bookings_with_version(
        merge_feed_into_tables(stored, feed)["booking"], versions
    )


def fact_ticket_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales fact: one row per ticket, with five dimension keys and its booking's payment fields."""
    warehouse = run_initial_load(spark, data_dir, "fact_ticket_sales")
    return _with_flight_codes(
        _with_passenger(warehouse["fact_ticket_sales"], warehouse), warehouse
    ).select(
        *(
            "ticket_sales_id",
            "ticket_number",
            "time_id",
            "passport_number",
            "route_code",
            "airline_code",
        ),
        *(
            "tail_number",
            "flight_number",
            "booking_ref",
            "cabin_class",
            "price",
            "baggage_kg",
            "ticket_status",
        ),
        *("payment_method", "payment_status"),
    )


def fact_flight_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flight fact: one row per flight, with its status, delay, active ticket count and revenue."""
    warehouse = run_initial_load(spark, data_dir, "fact_flight_performance")
    return _with_flight_codes(warehouse["fact_flight_performance"], warehouse).select(
        "flight_perf_id",
        "flight_number",
        "time_id",
        "route_code",
        "airline_code",
        "tail_number",
        *RESTATED_COLUMNS,
    )


def bridge_ticket_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ticket-service bridge table, excluding orphan rows whose ticket was not loaded."""
    warehouse = run_initial_load(spark, data_dir, "bridge_ticket_service")
    bridge = with_dimension_attributes(
        warehouse["bridge_ticket_service"], warehouse, "dim_service", "service_code"
    )
    return bridge.select("ticket_number", "service_code", "quantity", "price_paid")


def fact_ticket_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and refresh the service fact, which adds time and passenger keys to each purchase in the bridge table."""
    initial, refreshed = load_and_refresh(spark, data_dir, "fact_ticket_service")
    purchases = _with_passenger(
        _with_load_no(initial, refreshed, "fact_ticket_service"), refreshed
    )
    return with_dimension_attributes(
        purchases, refreshed, "dim_service", "service_code"
    ).select(
        *(
            "ticket_service_id",
            "ticket_number",
            "service_code",
            "time_id",
            "passport_number",
        ),
        *("quantity", "price_paid", "load_no"),
    )


def ticket_sales_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales facts appended by a refresh: new tickets, and existing ones with late-arriving parent rows."""
    initial, refreshed = load_and_refresh(spark, data_dir, "fact_ticket_sales")
    appended = refreshed.appended_since(initial, "fact_ticket_sales")
    enriched = _with_passenger(appended, refreshed, ["passport_number", "email"])
    stored_tickets = read_stored_tables(spark, data_dir)["ticket"].selectExpr(
        "ticket_number", "true AS was_stored"
    )
    return (
        with_dimension_attributes(enriched, refreshed, "dim_route", "route_code")
        .join(
            apply_bloom_filter(stored_tickets, appended, ["ticket_number"]),
            "ticket_number",
            "left",
        )
        .fillna({"was_stored": False})
        .select(
            *(
                "ticket_sales_id",
                "ticket_number",
                "time_id",
                "passport_number",
                "email",
                "route_code",
            ),
            *("price", "ticket_status", "was_stored"),
        )
    )


def restate_flight_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge later sales, cancellations and status changes into the flight fact, and label each row's change kind."""
    fact = FACT_FLIGHT_PERFORMANCE
    stored, merged, load_date = build_source_snapshots(spark, data_dir, [fact.name])
    initial = warehouse_load.load_warehouse(
        stored, create_scratch_store(spark, "warehouse"), STORED_AS_OF, [fact.name]
    )
    restated = restate_flight_fact(merged, initial.store, load_date)
    compared = with_change_kind(
        restated[fact.name], initial[fact.name], fact.key, RESTATED_COLUMNS
    )
    return compared.select(*fact.key, *RESTATED_COLUMNS, "change_kind")
