"""DuckDB reference queries that define the expected results of the data quality checks and audits."""

from skyledger.model import OPERATIONAL, Field
from skyledger.sources.sql import FEED_CTES, PLACE_CTES, comma_join, union_all_sql
from skyledger.warehouse.sql import FIRST_LOAD

# (child table, foreign key columns, parent table)
_FOREIGN_KEYS = (
    ("city", "country_code", "country"),
    ("airline", "country_code", "country"),
    ("passenger", "nationality", "country"),
    ("airport", "city_code", "city"),
    ("aircraft", "airline_code", "airline"),
    ("flight", "airline_code", "airline"),
    ("route", "origin_airport", "airport"),
    ("route", "destination_airport", "airport"),
    ("flight", "route_code", "route"),
    ("flight", "tail_number", "aircraft"),
    ("ticket_service", "service_code", "service"),
    ("booking", "passenger_passport", "passenger"),
    ("booking", "flight_number, scheduled_date", "flight"),
    ("ticket", "booking_ref", "booking"),
    ("ticket_service", "ticket_number", "ticket"),
)
_UNIQUE_VALUES = {
    "country": "country_name",
    "airline": "airline_name",
    "service": "service_name",
    "passenger": "email",
    "route": "origin_airport, destination_airport",
}
_KEYS = {name: comma_join(table.key) for name, table in OPERATIONAL.items()}

_FAULTS = f"""{PLACE_CTES}, {FEED_CTES},
found AS ({union_all_sql(f"SELECT line_id, table_name, unnest(faults) AS fault FROM {name}_line" for name in OPERATIONAL)})
"""

CHECK_TYPES = f"""
WITH {_FAULTS}
SELECT line_id, table_name, fault[2] AS column_name, fault[1] AS problem
FROM found WHERE fault[1] IN ('malformed', 'too_long', 'bad_value')
"""

CHECK_NOT_NULL = f"""
WITH {_FAULTS} SELECT line_id, table_name, fault[2] AS column_name FROM found WHERE fault[1] = 'not_null'
"""

CHECK_ROW_RULES = f"""
WITH {_FAULTS}
SELECT line_id, table_name, fault[1] AS rule_kind, fault[2] AS rule_name
FROM found WHERE fault[1] IN ('range', 'domain', 'cross')
"""

CHECK_PRIMARY_KEYS = f"WITH {PLACE_CTES}, {FEED_CTES} " + union_all_sql(
    f"""SELECT delivery_date, table_name, concat_ws('|', {_KEYS[name]}) AS row_key, count(*) AS line_count,
        count(DISTINCT ({comma_join(table.delivered_columns)})) AS distinct_rows, min(line_id) AS first_line_id
    FROM valid_{name} GROUP BY delivery_date, table_name, {_KEYS[name]} HAVING count(*) > 1"""
    for name, table in OPERATIONAL.items()
)

CHECK_UNIQUE_KEYS = f"WITH {PLACE_CTES}, {FEED_CTES} " + union_all_sql(
    f"""SELECT '{name}' AS table_name, {_KEYS[name]} AS row_key, concat_ws('|', {columns}) AS unique_value,
        count(*) OVER (PARTITION BY {columns}) AS holders
    FROM merged_{name} QUALIFY holders > 1"""
    for name, columns in _UNIQUE_VALUES.items()
)

CHECK_FOREIGN_KEYS = f"WITH {PLACE_CTES} " + union_all_sql(
    f"""SELECT '{child}' AS table_name, '{columns.split(",")[0]}' AS column_name,
        concat_ws('|', {_KEYS[child]}) AS row_key, concat_ws('|', {columns}) AS missing_value
    FROM {child} ANTI JOIN (SELECT {_KEYS[parent]} FROM {parent}) parent({columns}) USING ({columns})
    WHERE {columns.split(",")[0]} IS NOT NULL"""
    for child, columns, parent in _FOREIGN_KEYS
)


def _first_arrivals_sql(name: str) -> str:
    return f"""(
    FROM (SELECT *, DATE '2026-06-01' AS delivery_date FROM {name} UNION ALL BY NAME FROM valid_{name})
    QUALIFY row_number() OVER (PARTITION BY {_KEYS[name]} ORDER BY delivery_date, line_id) = 1)"""


_WAITS = union_all_sql(
    f"""SELECT '{child}' AS child_table, '{parent}' AS parent_table, delivery_date AS arrival_date,
        parent_date - delivery_date AS wait
    FROM {_first_arrivals_sql(child)}
    LEFT JOIN (SELECT {_KEYS[parent]}, delivery_date FROM {_first_arrivals_sql(parent)}) parent({columns}, parent_date)
        USING ({columns})"""
    for child, columns, parent in _FOREIGN_KEYS
    if parent in ("passenger", "flight", "booking", "ticket")
)

LATE_PARENT_ARRIVALS = f"""
WITH {PLACE_CTES}, {FEED_CTES}
SELECT child_table, parent_table, arrival_date, count(*) AS children, count(*) FILTER (wait <= 0) AS on_time,
    count(*) FILTER (wait > 0) AS late, count(*) - count(wait) AS unresolved,
    (max(wait) FILTER (wait > 0))::INT AS max_wait_days
FROM ({_WAITS}) GROUP BY ALL
"""

DROPPED_TICKET_AUDIT = f"""
WITH {FIRST_LOAD}
SELECT ticket_number, booking_ref, ticket_status, price,
    CASE WHEN booked_at IS NULL THEN 'booking'
         WHEN departure_time IS NULL THEN 'flight'
         WHEN passenger_passport NOT IN (SELECT passport_number FROM passenger) THEN 'passenger'
         WHEN route_code NOT IN (SELECT route_code FROM route_1) THEN 'route'
         WHEN airline_code NOT IN (SELECT iata_code FROM airline_1) THEN 'airline'
         ELSE 'aircraft' END AS reason
FROM ticket ANTI JOIN sale_1 USING (ticket_number)
LEFT JOIN booking USING (booking_ref) LEFT JOIN flight USING (flight_number, scheduled_date)
"""

REVENUE_RECONCILIATION = f"""
WITH {FIRST_LOAD}
SELECT date_trunc('month', scheduled_date)::DATE AS flight_month,
    count(*) AS source_tickets, sum(price)::DECIMAL(20,2) AS source_revenue,
    count(status) AS flight_fact_tickets,
    coalesce(sum(price) FILTER (status IS NOT NULL), 0)::DECIMAL(20,2) AS flight_fact_revenue,
    count(sold_price) AS sales_fact_tickets, coalesce(sum(sold_price), 0)::DECIMAL(20,2) AS sales_fact_revenue,
    count(*) = count(sold_price) AS balanced
FROM live LEFT JOIN flight_1 USING (flight_number, scheduled_date)
LEFT JOIN (SELECT ticket_number, price AS sold_price FROM sale_1) USING (ticket_number)
GROUP BY ALL
"""

_COPIED_VALUES = union_all_sql(
    f"""SELECT ticket_number, '{column}' AS column_name, old.{column}::VARCHAR AS warehouse_value,
        new.{column}::VARCHAR AS source_value
    FROM sale_1 old JOIN now new USING (ticket_number)"""
    for column in (
        *("booking_ref", "cabin_class", "price", "baggage_kg", "ticket_status"),
        *("scheduled_date", "payment_method", "payment_status"),
    )
)

STALE_TICKET_SALES = f"""
WITH {FIRST_LOAD}, {FEED_CTES},
now AS (FROM merged_ticket LEFT JOIN merged_booking USING (booking_ref))
FROM ({_COPIED_VALUES}) WHERE warehouse_value IS DISTINCT FROM source_value
"""

_MEMBER_VALUES = {
    "country": ["country_name"],
    "city": ["city_name", "country_code"],
    "airport": ["airport_name", "city_code"],
    "route": ["distance_km", "origin_airport", "destination_airport"],
    "airline": ["airline_name", "country_code"],
    "passenger": ["first_name", "last_name", "nationality", "email", "phone"],
    "aircraft": ["model", "total_seats", "economy_seats", "business_seats"],
    "service": ["service_name", "category", "base_price"],
}

STALE_DIMENSIONS = f"WITH {FIRST_LOAD}, {FEED_CTES} " + union_all_sql(
    f"""SELECT 'dim_{name}' AS table_name, {_KEYS[name]} AS code, '{column}' AS column_name,
        old.{column}::VARCHAR AS warehouse_value, new.{column}::VARCHAR AS source_value
    FROM {name}_1 old JOIN merged_{name} new USING ({_KEYS[name]})
    WHERE old.{column} IS DISTINCT FROM new.{column}"""
    for name, columns in _MEMBER_VALUES.items()
    for column in columns
)

DELIVERY_SCORECARD = f"""
WITH {PLACE_CTES}, {FEED_CTES},
judged AS (
    SELECT *, [fault[1] FOR fault IN faults] AS kinds
    FROM ({union_all_sql(f"SELECT delivery_date, table_name, faults FROM {name}_line" for name in OPERATIONAL)})
)
SELECT delivery_date, table_name, count(*) AS lines, count(*) FILTER ('malformed' IN kinds) AS malformed,
    count(*) FILTER (list_has_any(kinds, ['too_long', 'bad_value'])) AS with_unfit_field,
    count(*) FILTER ('not_null' IN kinds) AS with_missing_value,
    count(*) FILTER (list_has_any(kinds, ['range', 'domain', 'cross'])) AS with_broken_rule,
    count(*) FILTER (len(kinds) = 0) / count(*) AS valid_share
FROM judged GROUP BY ALL
"""

TICKET_STATUS_TRANSITIONS = f"""
WITH {PLACE_CTES}, {FEED_CTES},
step AS (
    SELECT delivery_date, ticket_status AS new_status,
        lag(ticket_status) OVER (PARTITION BY ticket_number ORDER BY delivery_date NULLS FIRST, line_id) AS old_status,
        ['ISSUED', 'CHECKED_IN', 'BOARDED', 'USED', 'CANCELLED'] AS life
    FROM (FROM ticket UNION ALL BY NAME FROM valid_ticket)
)
SELECT delivery_date, old_status, new_status, count(*) AS lines,
    coalesce(list_position(life, new_status) < list_position(life, old_status)
        OR (old_status = 'USED' AND new_status = 'CANCELLED'), false) AS is_backwards
FROM step WHERE delivery_date IS NOT NULL GROUP BY ALL
"""


def _column_profile_sql(name: str, field: Field) -> str:
    column = field.name
    template = (
        "strftime(timezone('UTC', {}), '%Y-%m-%d %H:%M:%S.%f')"
        if field.kind == "timestamp"
        else "{}::VARCHAR"
    )
    top_value_sql = f"FROM {name} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1"
    return f"""
    SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        {template.format(f"min({column})")} AS min_value, {template.format(f"max({column})")} AS max_value,
        (SELECT {template.format(column)} {top_value_sql}) AS top_value, coalesce((SELECT count(*) {top_value_sql}), 0) AS top_count
    FROM {name}"""


PROFILE_TABLES = f"WITH {PLACE_CTES} " + union_all_sql(
    _column_profile_sql(name, field)
    for name, table in OPERATIONAL.items()
    for field in table.fields
)
