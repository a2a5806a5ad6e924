"""DuckDB SQL reference implementation of feed parsing and merging.

Every package has a module like this, which defines its expected query results independently of the Spark code.
The tests compare the two. The constants here are common table expressions (CTEs) that the other modules build on.
"""

from skyledger.model import OPERATIONAL, Field, Table

# Validation rules for parsed lines: (table, rule kind, rule name, condition that must hold).
_LINE_RULES = (
    ("aircraft", "range", "total_seats", "total_seats > 0"),
    ("aircraft", "range", "economy_seats", "economy_seats >= 0"),
    ("aircraft", "range", "business_seats", "business_seats >= 0"),
    (
        "aircraft",
        "cross",
        "chk_seats",
        "economy_seats::INT + business_seats <= total_seats",
    ),
    ("route", "range", "distance_km", "distance_km > 0"),
    (
        "route",
        "cross",
        "chk_different_airports",
        "origin_airport <> destination_airport",
    ),
    (
        "flight",
        "domain",
        "status",
        "status SIMILAR TO 'SCHEDULED|BOARDING|DEPARTED|ARRIVED|CANCELLED|DELAYED'",
    ),
    ("flight", "range", "delay_minutes", "delay_minutes >= 0"),
    ("flight", "cross", "chk_times", "arrival_time > departure_time"),
    ("booking", "range", "total_amount", "total_amount >= 0"),
    (
        "booking",
        "domain",
        "payment_status",
        "payment_status SIMILAR TO 'PENDING|PAID|REFUNDED|FAILED'",
    ),
    (
        "booking",
        "domain",
        "payment_method",
        "payment_method SIMILAR TO 'CARD|BANK_TRANSFER|CASH'",
    ),
    (
        "ticket",
        "domain",
        "cabin_class",
        "cabin_class SIMILAR TO 'ECONOMY|BUSINESS|FIRST'",
    ),
    ("ticket", "range", "price", "price >= 0"),
    ("ticket", "range", "baggage_kg", "baggage_kg >= 0"),
    (
        "ticket",
        "domain",
        "ticket_status",
        "ticket_status SIMILAR TO 'ISSUED|CHECKED_IN|BOARDED|USED|CANCELLED'",
    ),
    (
        "service",
        "domain",
        "category",
        "category SIMILAR TO 'BAGGAGE|MEAL|SEAT|INSURANCE|PRIORITY|OTHER'",
    ),
    ("service", "range", "base_price", "base_price >= 0"),
    ("ticket_service", "range", "quantity", "quantity > 0"),
    ("ticket_service", "range", "price_paid", "price_paid >= 0"),
)

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'


def comma_join(items) -> str:
    return ", ".join(items)


def union_all_sql(queries) -> str:
    return "\nUNION ALL\n".join(queries)


def _parse_value_sql(field: Field, raw_expr: str) -> str:
    if field.is_text:
        value = f"rtrim({raw_expr}, ' ')" if field.kind == "char" else raw_expr
        return f"CASE WHEN length({value}) <= {field.max_length} THEN {value} END"
    pattern, sql_type = {
        "smallint": (r"[+-]?\d+", "SMALLINT"),
        "decimal": (r"[+-]?\d+(\.\d+)?", "DECIMAL(10,2)"),
        "boolean": ("[tT]([rR][uU][eE])?|[fF]([aA][lL][sS][eE])?", "BOOLEAN"),
        "date": (r"\d{4}-\d\d-\d\d", "DATE"),
        "timestamp": (
            r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-](0\d|1[0-5])(:[0-5]\d)?",
            "TIMESTAMPTZ",
        ),
    }[field.kind]
    year_check = (
        f" AND {raw_expr} NOT LIKE '0000%'"
        if field.kind in ("date", "timestamp")
        else ""
    )
    return f"CASE WHEN {raw_expr} SIMILAR TO '{pattern}'{year_check} THEN TRY_CAST({raw_expr} AS {sql_type}) END"


def _line_ctes_sql(table: Table) -> str:
    """Build a table's feed CTEs: ``<table>_line`` has all lines with their validation errors, ``valid_<table>``
    the valid lines, and ``merged_<table>`` the stored table with the latest valid line per key upserted.
    """
    name, key = table.name, comma_join(table.key)
    fields = list(enumerate(table.delivered_fields, start=1))
    checks = [
        (f"NOT ({condition})", kind, rule)
        for target, kind, rule, condition in _LINE_RULES
        if target == name
    ]
    for i, field in fields:
        error_kind = "too_long" if field.is_text else "bad_value"
        checks.append(
            (f"texts[{i}] IS NOT NULL AND {field.name} IS NULL", error_kind, field.name)
        )
        if not field.nullable:
            checks.append((f"texts[{i}] IS NULL", "not_null", field.name))
    errors_sql = comma_join(
        f"CASE WHEN {condition} THEN ['{kind}', '{rule}'] END"
        for condition, kind, rule in checks
    )
    return f"""
{name}_line AS (
    SELECT * EXCLUDE (texts),
        CASE WHEN len(texts) = {len(fields)} THEN [fault FOR fault IN [{errors_sql}] IF fault IS NOT NULL]
             ELSE [['malformed', '*']] END AS faults
    FROM (
        SELECT *, {comma_join(f"{_parse_value_sql(field, f'texts[{i}]')} AS {field.name}" for i, field in fields)}
        FROM split_line WHERE table_name = '{name}'
    )
),
valid_{name} AS (SELECT * FROM {name}_line WHERE len(faults) = 0),
merged_{name} AS ({upsert_sql(table, f"valid_{name}")}),
faulty_{name}_file AS (
    SELECT DISTINCT delivery_date FROM {name}_line
    GROUP BY delivery_date, {key} HAVING count(*) > 1 OR max(len(faults)) > 0
)"""


def upsert_sql(table: Table, source: str) -> str:
    """Build a query that returns the stored table with the latest row per key from ``source`` upserted."""
    key = comma_join(table.key)
    preserved_exprs = {
        "first_seats": "coalesce(old.first_seats, 0)::SMALLINT",
        "created_at": "coalesce(old.created_at, timezone('UTC', new.first_delivery::TIMESTAMP))",
    }
    return f"""
    SELECT * FROM {table.name} ANTI JOIN {source} USING ({key})
    UNION ALL
    SELECT {comma_join(preserved_exprs.get(column, f"new.{column}") for column in table.columns)}
    FROM (
        SELECT *, min(delivery_date) OVER (PARTITION BY {key}) AS first_delivery FROM {source}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY delivery_date DESC, line_id DESC) = 1
    ) new LEFT JOIN {table.name} old USING ({key})
"""


PLACE_CTES = """
country AS (SELECT place_code AS country_code, place_name AS country_name FROM place WHERE place_kind = 'country'),
city AS (SELECT place_code AS city_code, place_name AS city_name, country_code FROM place WHERE place_kind = 'city')"""

FEED_CTES = f"""
split_line AS (
    SELECT line_id, delivery_date, table_name,
        CASE WHEN (raw_line || ',') SIMILAR TO '(?:{_CSV_FIELD_PATTERN})+' THEN [
            CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '') END
            FOR field IN regexp_extract_all(raw_line || ',', '{_CSV_FIELD_PATTERN}', 1)
        ] END AS texts
    FROM feed_line WHERE table_name IN ({comma_join(f"'{name}'" for name in OPERATIONAL)})
),
{comma_join(_line_ctes_sql(table) for table in OPERATIONAL.values())}"""

ACTIVE_TICKETS_CTE = """
live AS (
    SELECT *, timezone('UTC', booked_at)::DATE AS booked_on
    FROM ticket JOIN booking USING (booking_ref) WHERE ticket_status <> 'CANCELLED'
),
flight_sales AS (
    SELECT flight.*, count(price) AS tickets_sold, coalesce(sum(price), 0)::DECIMAL(20,2) AS total_revenue
    FROM flight LEFT JOIN live USING (flight_number, scheduled_date) GROUP BY ALL
)"""
