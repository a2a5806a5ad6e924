"""DuckDB reference queries for the expected results of the operational loads."""

from skyledger.model import OPERATIONAL, WAREHOUSE, ForeignKey
from skyledger.sources.sql import (
    FEED_CTES,
    PLACE_CTES,
    comma_join,
    upsert_sql,
    union_all_sql,
)

AMOUNTS = {
    "booking": "total_amount",
    "ticket": "price",
    "service": "base_price",
    "ticket_service": "price_paid",
}


def amount_total_sql(name: str) -> str:
    return f"{f'coalesce(sum({AMOUNTS[name]}), 0)' if name in AMOUNTS else 'NULL'}::DECIMAL(20,2)"


def _rejection_condition_sql(name: str) -> str:
    """Build the predicate that rejects the table's file for ``next.delivery_date``, given ``done.applied``."""
    table = OPERATIONAL[name]
    conditions = [f"next.delivery_date IN (FROM faulty_{name}_file)"]
    if name == "aircraft":
        conditions.append(
            """next.delivery_date IN (
            SELECT delivery_date FROM valid_aircraft new JOIN aircraft old USING (tail_number)
            WHERE new.economy_seats::INT + new.business_seats + old.first_seats > new.total_seats)"""
        )
    if table.unique:
        projection = (
            f"{comma_join(table.key)} AS code, [{comma_join(table.unique)}] AS held"
        )
        conditions.append(f"""(
            SELECT count(*) > count(DISTINCT held) FROM (
                SELECT arg_max(held, day) AS held
                FROM (SELECT {projection}, DATE '-infinity' AS day FROM {name}
                      UNION ALL SELECT {projection}, delivery_date FROM valid_{name})
                WHERE isinf(day) OR day = next.delivery_date OR list_contains(done.applied, day)
                GROUP BY code))""")
    return " OR ".join(conditions)


def _loaded(*names: str) -> str:
    """Build the ``loaded_<table>`` CTEs, applying each delivery atomically across the given tables."""
    steps_cte = f"steps_{names[0]}"
    applied_cte = f"applied_{names[0]}"
    table_ctes = (
        f"accepted_{name} AS (FROM valid_{name} SEMI JOIN {applied_cte} USING (delivery_date)),"
        f"loaded_{name} AS ({upsert_sql(OPERATIONAL[name], f'accepted_{name}')})"
        for name in names
    )
    return f"""
{steps_cte}(step, applied) AS (
    SELECT 0::BIGINT, []::DATE[]
    UNION ALL
    SELECT next.step, CASE WHEN {" OR ".join(map(_rejection_condition_sql, names))} THEN done.applied
                           ELSE list_append(done.applied, next.delivery_date) END
    FROM {steps_cte} done JOIN delivery next ON next.step = done.step + 1
),
{applied_cte} AS (SELECT DISTINCT unnest(applied) AS delivery_date FROM {steps_cte}),
{comma_join(table_ctes)}"""


_DELIVERIES = f"""
WITH RECURSIVE {PLACE_CTES}, {FEED_CTES},
delivery AS (SELECT delivery_date, row_number() OVER (ORDER BY delivery_date) AS step FROM split_line GROUP BY 1)"""


def _audit_sql(name: str) -> str:
    key_columns = comma_join(OPERATIONAL[name].key)
    return f"""
    SELECT delivery_date, '{name}' AS table_name, (SELECT count(*) FROM {name}) AS stored_rows,
        (SELECT count(*) FROM {name}_line WHERE delivery_date = delivery.delivery_date) AS lines_read,
        (SELECT count(*) FROM (SELECT min(delivery_date) AS day FROM accepted_{name} ANTI JOIN {name} USING ({key_columns})
                               GROUP BY {key_columns}) WHERE day = delivery.delivery_date) AS rows_inserted
    FROM delivery"""


LOAD_OPERATIONAL = f"""{_DELIVERIES}, {_loaded(*OPERATIONAL)}
SELECT delivery_date, table_name, lines_read, delivery_date IN (FROM applied_country) AS accepted, rows_inserted,
    CASE WHEN delivery_date IN (FROM applied_country) THEN lines_read - rows_inserted ELSE 0 END AS rows_updated,
    (stored_rows + sum(rows_inserted) OVER (PARTITION BY table_name ORDER BY delivery_date))::BIGINT AS row_count
FROM ({union_all_sql(map(_audit_sql, OPERATIONAL))})
"""

RESUME_OPERATIONAL_LOAD = f"{_DELIVERIES}, {_loaded(*OPERATIONAL)}" + union_all_sql(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_at_stop, count(*) AS row_count,
        {amount_total_sql(name)} AS amount FROM loaded_{name}"""
    for name in OPERATIONAL
)


def _table_snapshots_sql(name: str) -> str:
    """Build the ``<table>_on`` CTE, a snapshot of the table as of each warehouse load."""
    table = OPERATIONAL[name]
    columns = comma_join(table.delivered_columns)
    return f"""
{name}_on AS (
    SELECT day, {columns} FROM load_day JOIN (
        SELECT {columns}, DATE '2026-06-01' AS since FROM {name}
        UNION ALL SELECT {columns}, delivery_date FROM accepted_{name}
    ) ON since <= day
    QUALIFY row_number() OVER (PARTITION BY day, {comma_join(table.key)} ORDER BY since DESC) = 1
)"""


FILES_TO_REPORTS = f"""{_DELIVERIES}, {_loaded(*OPERATIONAL)},
load_day(day) AS (SELECT DATE '2026-06-01' UNION FROM applied_country),
{comma_join(map(_table_snapshots_sql, OPERATIONAL))},
city_since AS (SELECT city_code, min(day) AS since FROM city_on JOIN country_on USING (country_code, day) GROUP BY 1),
airline_since AS (
    SELECT iata_code AS airline_code, min(day) AS since
    FROM airline_on JOIN country_on USING (country_code, day) GROUP BY 1
),
airport_since AS (
    SELECT iata_code, min(day) AS since FROM airport_on JOIN city_since c USING (city_code)
    WHERE c.since <= day GROUP BY 1
),
route_since AS (
    SELECT route_code, min(day) AS since FROM route_on
    JOIN airport_since a ON a.iata_code = origin_airport AND a.since <= day
    JOIN airport_since b ON b.iata_code = destination_airport AND b.since <= day
    GROUP BY 1
),
fact AS (
    SELECT scheduled_date, price, ticket_status
    FROM ticket_on JOIN booking_on b USING (booking_ref, day)
    JOIN flight_on USING (flight_number, scheduled_date, day)
    JOIN route_since r USING (route_code) JOIN airline_since a USING (airline_code)
    SEMI JOIN aircraft_on USING (tail_number, day)
    SEMI JOIN passenger_on p ON p.passport_number = b.passenger_passport AND p.day = b.day
    WHERE r.since <= day AND a.since <= day
    QUALIFY row_number() OVER (PARTITION BY ticket_number ORDER BY day) = 1
)
SELECT year(scheduled_date)::SMALLINT AS year, month(scheduled_date)::SMALLINT AS month_num,
    rpad(monthname(scheduled_date), 9, ' ') AS month_name, count(*) AS tickets_sold,
    sum(price)::DECIMAL(20,2) AS total_revenue
FROM fact WHERE ticket_status <> 'CANCELLED' GROUP BY ALL ORDER BY 1, 2
"""

RESET_TABLES = f"WITH {PLACE_CTES} " + union_all_sql(
    f"""SELECT '{name}' AS table_name, '{"warehouse" if name in WAREHOUSE else "operational"}' AS layer,
        {len(table.fields)} AS column_count,
        {"0" if name in WAREHOUSE else f"(SELECT count(*) FROM {name})"}::BIGINT AS rows_before_reset,
        0::BIGINT AS row_count"""
    for name, table in (OPERATIONAL | WAREHOUSE).items()
)

STAGE_BOOKING_FILES = f"""
WITH {PLACE_CTES}, {FEED_CTES}
SELECT * EXCLUDE (line_id, table_name, faults) FROM booking_line
WHERE NOT list_has_any([fault[1] FOR fault IN faults], ['malformed', 'too_long', 'bad_value'])
"""

LOAD_REFERENCE_TABLES = f"""{_DELIVERIES},
{comma_join(_loaded(name) for name in ("country", "city", "airport", "airline", "route", "service"))}
SELECT 'country' AS table_name, country_code AS code, country_name AS name, NULL::VARCHAR AS parent_code,
    NULL::VARCHAR AS detail, NULL::BOOLEAN AS is_active, NULL::SMALLINT AS distance_km,
    NULL::DECIMAL(10,2) AS base_price
FROM loaded_country
UNION ALL SELECT 'city', city_code, city_name, country_code, NULL, NULL, NULL, NULL FROM loaded_city
UNION ALL SELECT 'airport', iata_code, airport_name, city_code, timezone, NULL, NULL, NULL FROM loaded_airport
UNION ALL SELECT 'airline', iata_code, airline_name, country_code, NULL, is_active, NULL, NULL FROM loaded_airline
UNION ALL SELECT 'route', route_code, NULL, origin_airport, destination_airport, NULL, distance_km, NULL
FROM loaded_route
UNION ALL SELECT 'service', service_code, service_name, NULL, category, NULL, NULL, base_price FROM loaded_service
"""

LOAD_AIRCRAFT = f"{_DELIVERIES}, {_loaded('aircraft')} FROM loaded_aircraft"
LOAD_FLIGHT = f"{_DELIVERIES}, {_loaded('flight')} FROM loaded_flight"
LOAD_PASSENGER = f"{_DELIVERIES}, {_loaded('passenger')} FROM loaded_passenger"
LOAD_BOOKING = f"{_DELIVERIES}, {_loaded('booking')} FROM loaded_booking"
LOAD_TICKET = f"{_DELIVERIES}, {_loaded('ticket')} FROM loaded_ticket"
LOAD_TICKET_SERVICE = (
    f"{_DELIVERIES}, {_loaded('ticket_service')} FROM loaded_ticket_service"
)


def _outcomes_sql(name: str) -> str:
    table = OPERATIONAL[name]
    columns = comma_join(table.delivered_columns)
    return f"""
    SELECT '{name}' AS table_name,
        (SELECT count(*) FROM {name}_line) AS lines_read,
        (SELECT count(*) FROM valid_{name}) AS valid_lines,
        (SELECT count(*) FROM (SELECT DISTINCT {comma_join(table.key)} FROM valid_{name})) AS winners,
        (SELECT count(*) FROM (SELECT {columns} FROM merged_{name} EXCEPT SELECT {columns} FROM {name})) AS different,
        (SELECT count(*) FROM {name}) AS stored_rows,
        (SELECT count(*) FROM merged_{name}) AS row_count"""


LOAD_WITH_QUARANTINE = f"""
WITH {PLACE_CTES}, {FEED_CTES}
SELECT table_name, lines_read, lines_read - valid_lines AS quarantined, valid_lines - winners AS superseded,
    row_count - stored_rows AS inserted, winners - different AS unchanged,
    different - (row_count - stored_rows) AS updated, row_count
FROM ({union_all_sql(map(_outcomes_sql, OPERATIONAL))})
"""


def _rejection_reasons_sql(name: str) -> str:
    table = OPERATIONAL[name]
    select_prefix = "SELECT delivery_date, table_name, line_id"
    key_columns = comma_join(table.key)
    partition_clause = f"PARTITION BY delivery_date, {key_columns}"
    latest_lines_sql = (
        f"(FROM valid_{name} QUALIFY line_id = max(line_id) OVER ({partition_clause}))"
    )
    queries = [
        f"""{select_prefix}, CASE WHEN fault[1] IN ('too_long', 'bad_value') THEN 'unfit'
                WHEN fault[1] = 'not_null' THEN 'missing'
                WHEN fault[1] = 'malformed' THEN 'malformed' ELSE 'rule' END AS reason,
            if(fault[1] = 'cross', '*', fault[2]) AS column_name
        FROM (SELECT *, unnest(faults) AS fault FROM {name}_line)""",
        f"{select_prefix}, 'repeated_key', '*' FROM valid_{name} QUALIFY count(*) OVER ({partition_clause}) > 1",
    ]
    if name == "aircraft":
        queries.append(
            f"""{select_prefix}, 'seats', '*' FROM {latest_lines_sql} new JOIN aircraft old USING (tail_number)
            WHERE new.economy_seats::INT + new.business_seats + old.first_seats > new.total_seats"""
        )
    if table.unique:
        projection = f"{key_columns} AS code, [{comma_join(table.unique)}] AS held"
        queries.append(
            f"""SELECT day, '{name}', line_id, 'unique', '*' FROM (
            FROM delivery JOIN (SELECT {projection}, DATE '-infinity' AS day, 0 AS line_id FROM {name}
                                UNION ALL SELECT {projection}, delivery_date, line_id FROM valid_{name})
            ON day <= delivery_date WHERE isinf(day) OR day = delivery_date OR day IN (FROM applied_country)
            QUALIFY row_number() OVER (PARTITION BY delivery_date, code ORDER BY day DESC, line_id DESC) = 1
        ) QUALIFY count(*) OVER (PARTITION BY delivery_date, held) > 1 AND day = delivery_date"""
        )
    return union_all_sql(queries)


REJECTED_DELIVERY_REASONS = f"{_DELIVERIES}, {_loaded(*OPERATIONAL)} {union_all_sql(map(_rejection_reasons_sql, OPERATIONAL))}"


def _orphans_sql(name: str, link: ForeignKey) -> str:
    join_condition = " AND ".join(
        f"parent.{parent_col} = line.{child_col}"
        for child_col, parent_col in zip(link.columns, link.parent_columns, strict=True)
    )
    return f"""
    SELECT delivery_date, table_name, line_id, '{link.columns[0]}' AS column_name,
        concat_ws('|', {comma_join(OPERATIONAL[name].key)}) AS row_key,
        concat_ws('|', {comma_join(link.columns)}) AS missing_value
    FROM accepted_{name} line
    WHERE NOT EXISTS (FROM {link.parent} parent WHERE {join_condition}) AND NOT EXISTS (
        FROM accepted_{link.parent} parent WHERE {join_condition} AND parent.delivery_date <= line.delivery_date)"""


DELIVERED_MISSING_PARENTS = f"{_DELIVERIES}, {_loaded(*OPERATIONAL)}" + union_all_sql(
    _orphans_sql(name, link)
    for name, table in OPERATIONAL.items()
    for link in table.foreign_keys
)
