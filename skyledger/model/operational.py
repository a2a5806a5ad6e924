"""Schemas for the twelve operational tables. Fields are listed in CSV column order."""

from skyledger.model.table import (
    LOAD_TIME,
    MONEY,
    Field,
    ForeignKey,
    Rule,
    Table,
    index_by_name,
    non_negative,
    one_of,
    positive,
    references,
)

# Allowed values for each enumerated column. Ticket statuses are listed in lifecycle order.
FLIGHT_STATUSES = (
    "SCHEDULED",
    "BOARDING",
    "DEPARTED",
    "ARRIVED",
    "CANCELLED",
    "DELAYED",
)
PAYMENT_STATUSES = ("PENDING", "PAID", "REFUNDED", "FAILED")
PAYMENT_METHODS = ("CARD", "BANK_TRANSFER", "CASH")
CABINS = ("ECONOMY", "BUSINESS", "FIRST")
TICKET_STATUSES = ("ISSUED", "CHECKED_IN", "BOARDED", "USED", "CANCELLED")
SERVICE_CATEGORIES = ("BAGGAGE", "MEAL", "SEAT", "INSURANCE", "PRIORITY", "OTHER")

# Flight numbers repeat across days, so the key must include the date.
FLIGHT_KEY = ["flight_number", "scheduled_date"]

# Cast to int because the sum of three smallints can overflow 16 bits.
SEAT_CAPACITY_RULE = Rule(
    "cross",
    "chk_seats",
    "int(economy_seats) + business_seats + first_seats <= total_seats",
)

COUNTRY = Table(
    "country",
    (Field("country_code", "char(2)"), Field("country_name", "varchar(100)")),
    key=("country_code",),
    unique=("country_name",),
)

CITY = Table(
    "city",
    (
        Field("city_code", "char(3)"),
        Field("city_name", "varchar(100)"),
        Field("country_code", "char(2)"),
    ),
    key=("city_code",),
    foreign_keys=(references("country_code", "country"),),
)

AIRPORT = Table(
    "airport",
    (
        Field("iata_code", "char(3)"),
        Field("airport_name", "varchar(150)"),
        Field("city_code", "char(3)"),
        Field("timezone", "varchar(50)"),
    ),
    key=("iata_code",),
    foreign_keys=(references("city_code", "city"),),
)

AIRLINE = Table(
    "airline",
    (
        Field("iata_code", "char(2)"),
        Field("airline_name", "varchar(150)"),
        Field("country_code", "char(2)"),
        Field("is_active", "boolean", default="true"),
    ),
    key=("iata_code",),
    unique=("airline_name",),
    foreign_keys=(references("country_code", "country"),),
)

AIRCRAFT = Table(
    "aircraft",
    (
        Field("tail_number", "varchar(10)"),
        Field("model", "varchar(50)"),
        Field("total_seats", "smallint"),
        Field("economy_seats", "smallint"),
        Field("business_seats", "smallint"),
        Field("first_seats", "smallint", default="0", delivered=False),
        Field("airline_code", "char(2)"),
    ),
    key=("tail_number",),
    foreign_keys=(references("airline_code", "airline", "iata_code"),),
    rules=(
        positive("total_seats"),
        non_negative("economy_seats"),
        non_negative("business_seats"),
        non_negative("first_seats"),
        SEAT_CAPACITY_RULE,
    ),
)

ROUTE = Table(
    "route",
    (
        Field("route_code", "varchar(10)"),
        Field("origin_airport", "char(3)"),
        Field("destination_airport", "char(3)"),
        Field("distance_km", "smallint"),
    ),
    key=("route_code",),
    unique=("origin_airport", "destination_airport"),
    foreign_keys=(
        references("origin_airport", "airport", "iata_code"),
        references("destination_airport", "airport", "iata_code"),
    ),
    rules=(
        positive("distance_km"),
        Rule(
            "cross", "chk_different_airports", "origin_airport != destination_airport"
        ),
    ),
)

FLIGHT = Table(
    "flight",
    (
        Field("flight_number", "varchar(8)"),
        Field("scheduled_date", "date"),
        Field("airline_code", "char(2)"),
        Field("route_code", "varchar(10)"),
        Field("tail_number", "varchar(10)"),
        Field("departure_time", "timestamp"),
        Field("arrival_time", "timestamp"),
        Field("status", "varchar(20)", default="'SCHEDULED'"),
        Field("delay_minutes", "smallint", default="0"),
    ),
    key=tuple(FLIGHT_KEY),
    foreign_keys=(
        references("airline_code", "airline", "iata_code"),
        references("route_code", "route"),
        references("tail_number", "aircraft"),
    ),
    rules=(
        one_of("status", FLIGHT_STATUSES),
        non_negative("delay_minutes"),
        Rule("cross", "chk_times", "arrival_time > departure_time"),
    ),
)

PASSENGER = Table(
    "passenger",
    (
        Field("passport_number", "varchar(20)"),
        Field("first_name", "varchar(80)"),
        Field("last_name", "varchar(80)"),
        Field("date_of_birth", "date"),
        Field("nationality", "char(2)"),
        Field("email", "varchar(150)"),
        Field("phone", "varchar(20)", nullable=True),
        Field("created_at", "timestamp", default=LOAD_TIME, delivered=False),
    ),
    key=("passport_number",),
    unique=("email",),
    foreign_keys=(references("nationality", "country", "country_code"),),
)

BOOKING = Table(
    "booking",
    (
        Field("booking_ref", "char(6)"),
        Field("passenger_passport", "varchar(20)"),
        Field("flight_number", "varchar(8)"),
        Field("scheduled_date", "date"),
        Field("booked_at", "timestamp", default=LOAD_TIME),
        Field("total_amount", MONEY),
        Field("currency", "char(3)", default="'EUR'"),
        Field("payment_status", "varchar(20)", default="'PENDING'"),
        Field("payment_method", "varchar(20)", nullable=True),
    ),
    key=("booking_ref",),
    foreign_keys=(
        references("passenger_passport", "passenger", "passport_number"),
        ForeignKey(FLIGHT.key, "flight", FLIGHT.key),
    ),
    rules=(
        non_negative("total_amount"),
        one_of("payment_status", PAYMENT_STATUSES),
        one_of("payment_method", PAYMENT_METHODS),
    ),
)

TICKET = Table(
    "ticket",
    (
        Field("ticket_number", "varchar(14)"),
        Field("booking_ref", "char(6)"),
        Field("seat_number", "varchar(4)"),
        Field("cabin_class", "varchar(10)"),
        Field("fare_basis", "varchar(10)", nullable=True),
        Field("price", MONEY),
        Field("baggage_kg", "smallint", default="0"),
        Field("ticket_status", "varchar(20)", default="'ISSUED'"),
    ),
    key=("ticket_number",),
    foreign_keys=(references("booking_ref", "booking"),),
    rules=(
        one_of("cabin_class", CABINS),
        non_negative("price"),
        non_negative("baggage_kg"),
        one_of("ticket_status", TICKET_STATUSES),
    ),
)

SERVICE = Table(
    "service",
    (
        Field("service_code", "varchar(10)"),
        Field("service_name", "varchar(100)"),
        Field("category", "varchar(30)"),
        Field("base_price", MONEY),
    ),
    key=("service_code",),
    unique=("service_name",),
    rules=(one_of("category", SERVICE_CATEGORIES), non_negative("base_price")),
)

TICKET_SERVICE = Table(
    "ticket_service",
    (
        Field("ticket_number", "varchar(14)"),
        Field("service_code", "varchar(10)"),
        Field("quantity", "smallint", default="1"),
        Field("price_paid", MONEY),
    ),
    key=("ticket_number", "service_code"),
    foreign_keys=(
        references("ticket_number", "ticket"),
        references("service_code", "service"),
    ),
    rules=(positive("quantity"), non_negative("price_paid")),
)

OPERATIONAL = index_by_name(
    COUNTRY,
    CITY,
    AIRPORT,
    AIRLINE,
    AIRCRAFT,
    ROUTE,
    FLIGHT,
    PASSENGER,
    BOOKING,
    TICKET,
    SERVICE,
    TICKET_SERVICE,
)
