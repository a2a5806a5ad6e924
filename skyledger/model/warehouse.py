"""The warehouse snowflake schema: nine dimensions, three fact tables and a bridge table, in dependency order."""

from dataclasses import replace

from skyledger.model import operational as source
from skyledger.model.table import (
    MONEY_TOTAL,
    Field,
    Rule,
    Table,
    index_by_name,
    non_negative,
    one_of,
    references,
)


def _key_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name, "bigint") for name in names)


def _copy_fields(table: Table, *names: str) -> tuple[Field, ...]:
    """Copy the named field definitions from an operational table, dropping their defaults."""
    fields_by_name = {field.name: field for field in table.fields}
    return tuple(replace(fields_by_name[name], default=None) for name in names)


_TIME_ID = Field("time_id", "int")
_TIME_FK = references("time_id", "dim_time")
_COUNTRY_FK = references("country_key", "dim_country")
_PASSENGER_FK = references("passenger_key", "dim_passenger")
_SERVICE_FK = references("service_key", "dim_service")
_TICKET_SALES_FK = references("ticket_number", "fact_ticket_sales")
_FLIGHT_DIMENSION_FKS = (
    references("route_key", "dim_route"),
    references("airline_key", "dim_airline"),
    references("aircraft_key", "dim_aircraft"),
)

DIM_COUNTRY = Table(
    "dim_country",
    (*_key_fields("country_key"), *source.COUNTRY.fields),
    key=("country_code",),
    generated_key="country_key",
)

DIM_CITY = Table(
    "dim_city",
    (
        *_key_fields("city_key"),
        *_copy_fields(source.CITY, "city_code", "city_name"),
        *_key_fields("country_key"),
    ),
    key=("city_code",),
    generated_key="city_key",
    foreign_keys=(_COUNTRY_FK,),
)

DIM_AIRPORT = Table(
    "dim_airport",
    (
        *_key_fields("airport_key"),
        *_copy_fields(source.AIRPORT, "iata_code", "airport_name"),
        *_key_fields("city_key"),
    ),
    key=("iata_code",),
    generated_key="airport_key",
    foreign_keys=(references("city_key", "dim_city"),),
)

DIM_ROUTE = Table(
    "dim_route",
    (
        *_key_fields("route_key"),
        *_copy_fields(source.ROUTE, "route_code"),
        *_key_fields("origin_airport_key", "destination_airport_key"),
        *_copy_fields(source.ROUTE, "distance_km"),
    ),
    key=("route_code",),
    generated_key="route_key",
    foreign_keys=(
        references("origin_airport_key", "dim_airport", "airport_key"),
        references("destination_airport_key", "dim_airport", "airport_key"),
    ),
    rules=(
        Rule(
            "cross",
            "chk_different_airports",
            "origin_airport_key != destination_airport_key",
        ),
    ),
)

DIM_AIRLINE = Table(
    "dim_airline",
    (
        *_key_fields("airline_key"),
        *_copy_fields(source.AIRLINE, "iata_code", "airline_name"),
        *_key_fields("country_key"),
    ),
    key=("iata_code",),
    generated_key="airline_key",
    foreign_keys=(_COUNTRY_FK,),
)

DIM_AIRCRAFT = Table(
    "dim_aircraft",
    (
        *_key_fields("aircraft_key"),
        *_copy_fields(
            source.AIRCRAFT,
            "tail_number",
            "model",
            "total_seats",
            "economy_seats",
            "business_seats",
        ),
        Field("first_seats", "smallint", default="0"),
    ),
    key=("tail_number",),
    generated_key="aircraft_key",
    rules=(source.SEAT_CAPACITY_RULE,),
)

DIM_TIME = Table(
    "dim_time",
    (
        _TIME_ID,
        Field("full_date", "date"),
        Field("day_of_week", "smallint"),
        Field("day_name", "varchar(10)"),
        Field("month_num", "smallint"),
        Field("month_name", "varchar(10)"),
        Field("quarter", "smallint"),
        Field("year", "smallint"),
        Field("is_weekend", "boolean"),
    ),
    key=("time_id",),
)

PASSENGER_ATTRIBUTES = ("first_name", "last_name", "nationality", "email", "phone")
_SCD2_FIELDS = (
    Field("valid_from", "date"),
    Field("valid_to", "date", nullable=True),
    Field("is_current", "boolean", default="true"),
)

DIM_PASSENGER = Table(
    "dim_passenger",
    (
        *_key_fields("passenger_key"),
        *_copy_fields(source.PASSENGER, "passport_number", *PASSENGER_ATTRIBUTES),
        *_SCD2_FIELDS,
    ),
    key=("passport_number", "email"),
    generated_key="passenger_key",
)

DIM_SERVICE = Table(
    "dim_service",
    (*_key_fields("service_key"), *source.SERVICE.fields),
    key=("service_code",),
    generated_key="service_key",
)

FACT_TICKET_SALES = Table(
    "fact_ticket_sales",
    (
        *_key_fields("ticket_sales_id"),
        _TIME_ID,
        *_key_fields("passenger_key", "route_key", "airline_key", "aircraft_key"),
        *_copy_fields(source.BOOKING, "flight_number", "booking_ref"),
        *_copy_fields(
            source.TICKET,
            "ticket_number",
            "cabin_class",
            "price",
            "baggage_kg",
            "ticket_status",
        ),
        *_copy_fields(source.BOOKING, "payment_method", "payment_status"),
    ),
    key=("ticket_number",),
    generated_key="ticket_sales_id",
    foreign_keys=(_TIME_FK, _PASSENGER_FK, *_FLIGHT_DIMENSION_FKS),
    rules=(
        *source.TICKET.rules,
        one_of("payment_method", source.PAYMENT_METHODS),
        one_of("payment_status", source.PAYMENT_STATUSES),
    ),
)

FACT_FLIGHT_PERFORMANCE = Table(
    "fact_flight_performance",
    (
        *_key_fields("flight_perf_id"),
        _TIME_ID,
        *_key_fields("route_key", "airline_key", "aircraft_key"),
        *_copy_fields(source.FLIGHT, "flight_number", "status", "delay_minutes"),
        Field("tickets_sold", "bigint"),
        Field("total_revenue", MONEY_TOTAL),
    ),
    key=("flight_number", "time_id"),
    generated_key="flight_perf_id",
    foreign_keys=(_TIME_FK, *_FLIGHT_DIMENSION_FKS),
    rules=(
        one_of("status", source.FLIGHT_STATUSES),
        non_negative("delay_minutes"),
        non_negative("tickets_sold"),
        non_negative("total_revenue"),
    ),
)

BRIDGE_TICKET_SERVICE = Table(
    "bridge_ticket_service",
    (
        *_copy_fields(source.TICKET_SERVICE, "ticket_number"),
        *_key_fields("service_key"),
        *_copy_fields(source.TICKET_SERVICE, "quantity", "price_paid"),
    ),
    key=("ticket_number", "service_key"),
    foreign_keys=(_SERVICE_FK, _TICKET_SALES_FK),
    rules=source.TICKET_SERVICE.rules,
)

FACT_TICKET_SERVICE = Table(
    "fact_ticket_service",
    (
        *_key_fields("ticket_service_id"),
        _TIME_ID,
        *_key_fields("passenger_key", "service_key"),
        *_copy_fields(source.TICKET_SERVICE, "ticket_number", "quantity", "price_paid"),
    ),
    key=("ticket_number", "service_key"),
    generated_key="ticket_service_id",
    foreign_keys=(_TIME_FK, _PASSENGER_FK, _SERVICE_FK, _TICKET_SALES_FK),
    rules=source.TICKET_SERVICE.rules,
)

DIMENSIONS = index_by_name(
    DIM_COUNTRY,
    DIM_CITY,
    DIM_AIRPORT,
    DIM_ROUTE,
    DIM_AIRLINE,
    DIM_AIRCRAFT,
    DIM_TIME,
    DIM_PASSENGER,
    DIM_SERVICE,
)
FACTS = index_by_name(
    FACT_TICKET_SALES,
    FACT_FLIGHT_PERFORMANCE,
    BRIDGE_TICKET_SERVICE,
    FACT_TICKET_SERVICE,
)
WAREHOUSE = DIMENSIONS | FACTS

# Optional SCD Type 2 history table for dim_passenger. Each new version expires the previous one.
PASSENGER_HISTORY = Table(
    "passenger_history",
    (
        *_copy_fields(source.PASSENGER, "passport_number"),
        Field("version_no", "int"),
        *_copy_fields(source.PASSENGER, *PASSENGER_ATTRIBUTES),
        *_SCD2_FIELDS,
    ),
    key=("passport_number", "version_no"),
)
