"""DuckDB SQL reference queries for the warehouse loads.

Surrogate key values are not deterministic, so the ``..._CONTENT`` statements omit them.
"""

from skyledger.sources.sql import (
    FEED_CTES,
    ACTIVE_TICKETS_CTE,
    PLACE_CTES,
    union_all_sql,
)


def _warehouse_load_sql(load_no: int, source: str) -> str:
    """Build CTEs for the warehouse after load ``load_no`` from tables prefixed with ``source``, using natural keys."""

    def build_cte(name: str, key: str, query: str) -> str:
        with_load_no = f"SELECT *, {load_no} AS load_no FROM ({query})"
        if load_no == 1:
            return f"{name}_1 AS ({with_load_no})"
        return f"{name}_2 AS (FROM {name}_1 UNION ALL {with_load_no} ANTI JOIN {name}_1 USING ({key}))"

    ticket_bookings = f"{source}ticket JOIN {source}booking USING (booking_ref)"
    has_passenger = (
        f"passenger_passport IN (SELECT passport_number FROM passenger_{load_no})"
    )
    has_parents = f"""route_code IN (SELECT route_code FROM route_{load_no})
        AND airline_code IN (SELECT iata_code FROM airline_{load_no})
        AND tail_number IN (SELECT tail_number FROM aircraft_{load_no})"""
    airports = f"(SELECT iata_code FROM airport_{load_no})"
    ticket_flights = (
        f"{ticket_bookings} JOIN {source}flight USING (flight_number, scheduled_date)"
    )
    bridge_key = "ticket_number, service_code"
    table_specs = [
        ("country", "country_code", f"FROM {source}country"),
        (
            "city",
            "city_code",
            f"FROM {source}city SEMI JOIN country_{load_no} USING (country_code)",
        ),
        (
            "airport",
            "iata_code",
            f"FROM {source}airport SEMI JOIN city_{load_no} USING (city_code)",
        ),
        (
            "route",
            "route_code",
            f"FROM {source}route WHERE origin_airport IN {airports} AND destination_airport IN {airports}",
        ),
        (
            "airline",
            "iata_code",
            f"FROM {source}airline SEMI JOIN country_{load_no} USING (country_code)",
        ),
        ("aircraft", "tail_number", f"FROM {source}aircraft"),
        (
            "time",
            "scheduled_date",
            f"SELECT DISTINCT scheduled_date FROM {source}flight",
        ),
        ("passenger", "passport_number, email", f"FROM {source}passenger"),
        ("service", "service_code", f"FROM {source}service"),
        (
            "flight",
            "flight_number, scheduled_date",
            f"FROM {source}flight WHERE {has_parents}",
        ),
        (
            "sale",
            "ticket_number",
            f"FROM {ticket_flights} WHERE {has_parents} AND {has_passenger}",
        ),
        (
            "link",
            bridge_key,
            f"""FROM {source}ticket_service
            SEMI JOIN service_{load_no} USING (service_code) SEMI JOIN sale_{load_no} USING (ticket_number)""",
        ),
        (
            "purchase",
            bridge_key,
            f"""SELECT {bridge_key}, quantity, price_paid, scheduled_date, passenger_passport
            FROM {ticket_flights} JOIN link_{load_no} USING (ticket_number) WHERE {has_passenger}""",
        ),
    ]
    return ",\n".join(build_cte(*spec) for spec in table_specs)


FIRST_LOAD = f"{PLACE_CTES}, {ACTIVE_TICKETS_CTE}, {_warehouse_load_sql(1, '')}"
BOTH_LOADS = f"{FIRST_LOAD}, {FEED_CTES}, {_warehouse_load_sql(2, 'merged_')}"

_TIME_ID = "strftime(scheduled_date, '%Y%m%d')::INT AS time_id"
_RELATIONS = {
    **{
        f"dim_{name}": name
        for name in (
            "country",
            "city",
            "airport",
            "route",
            "airline",
            "aircraft",
            "time",
            "passenger",
            "service",
        )
    },
    "fact_flight_performance": "flight",
    "fact_ticket_sales": "sale",
    "bridge_ticket_service": "link",
    "fact_ticket_service": "purchase",
}
_AMOUNTS = {
    "flight": "SELECT coalesce(sum(price), 0) FROM live JOIN flight_1 USING (flight_number, scheduled_date)",
    "sale": "coalesce(sum(price), 0)",
    "link": "coalesce(sum(price_paid), 0)",
    "purchase": "coalesce(sum(price_paid), 0)",
}

LOAD_WAREHOUSE = f"WITH {FIRST_LOAD} " + union_all_sql(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
        ({_AMOUNTS.get(relation, "NULL")})::DECIMAL(20,2) AS amount FROM {relation}_1"""
    for name, relation in _RELATIONS.items()
)

REFRESH_WAREHOUSE = f"WITH {BOTH_LOADS} " + union_all_sql(
    f"""SELECT '{name}' AS table_name, count(*) FILTER (load_no = 1) AS rows_first_load,
        count(*) FILTER (load_no = 2) AS rows_added, 0::BIGINT AS rows_added_again, count(*) AS row_count
    FROM {relation}_2""" for name, relation in _RELATIONS.items()
)

RESUME_WAREHOUSE_LOAD = f"""
WITH {FIRST_LOAD}
SELECT {_TIME_ID},
    (SELECT count(*) FROM flight_1 WHERE scheduled_date = d.scheduled_date) AS flights,
    (SELECT count(*) FROM sale_1 WHERE scheduled_date = d.scheduled_date) AS tickets,
    (SELECT count(*) FROM purchase_1 WHERE scheduled_date = d.scheduled_date) AS service_rows,
    (SELECT coalesce(sum(price), 0) FROM sale_1 WHERE scheduled_date = d.scheduled_date)::DECIMAL(20,2)
        AS ticket_amount,
    (SELECT coalesce(sum(price_paid), 0) FROM purchase_1 WHERE scheduled_date = d.scheduled_date)::DECIMAL(20,2)
        AS service_amount
FROM time_1 d
"""

CHECK_WAREHOUSE = f"""
WITH {FIRST_LOAD},
totals AS (
    SELECT *, flight_number || '|' || scheduled_date AS row_key
    FROM flight_sales SEMI JOIN flight_1 USING (flight_number, scheduled_date)
)
SELECT 'bridge_ticket_service' AS table_name, 'ticket_not_loaded' AS rule_name,
    ticket_number || '|' || service_code AS row_key
FROM ticket_service SEMI JOIN service USING (service_code) ANTI JOIN sale_1 USING (ticket_number)
UNION ALL SELECT 'fact_flight_performance', 'tickets_sold', row_key FROM totals WHERE tickets_sold > 32767
UNION ALL SELECT 'fact_flight_performance', 'total_revenue', row_key FROM totals WHERE total_revenue >= 100000000
"""

DIM_GEOGRAPHY_CONTENT = f"""
WITH {BOTH_LOADS}
SELECT 'country' AS level, country_code AS code, country_name AS name, NULL AS parent_code, load_no FROM country_2
UNION ALL SELECT 'city', city_code, city_name, country_code, load_no FROM city_2
UNION ALL SELECT 'airport', iata_code, airport_name, city_code, load_no FROM airport_2
"""

DIM_ROUTE_CONTENT = f"WITH {BOTH_LOADS} FROM route_2"

DIM_AIRLINE_CONTENT = f"""
WITH {BOTH_LOADS}
SELECT iata_code, airline_name, country_code, country_name, airline_2.load_no
FROM airline_2 JOIN country_2 USING (country_code)
"""

DIM_AIRCRAFT_CONTENT = f"""
WITH {BOTH_LOADS} SELECT * EXCLUDE (airline_code) REPLACE (0::SMALLINT AS first_seats) FROM aircraft_2
"""

DIM_SERVICE_CONTENT = f"WITH {BOTH_LOADS} FROM service_2"

DIM_TIME = f"""
WITH {BOTH_LOADS}
SELECT {_TIME_ID}, scheduled_date AS full_date, dayofweek(full_date)::SMALLINT AS day_of_week,
    rpad(dayname(full_date), 9, ' ') AS day_name, month(full_date)::SMALLINT AS month_num,
    rpad(monthname(full_date), 9, ' ') AS month_name, quarter(full_date)::SMALLINT AS quarter,
    year(full_date)::SMALLINT AS year, isodow(full_date) > 5 AS is_weekend
FROM time_2
"""

_SIGHTINGS = f"""{PLACE_CTES}, {FEED_CTES},
sighting AS (
    SELECT passport_number, first_name, last_name, nationality, email, phone, DATE '2026-06-01' AS valid_from
    FROM passenger
    UNION ALL
    SELECT passport_number, first_name, last_name, nationality, email, phone, delivery_date FROM valid_passenger
    QUALIFY line_id = max(line_id) OVER (PARTITION BY passport_number, delivery_date)
),
history AS (
    SELECT passport_number, (row_number() OVER versions)::INT AS version_no, * EXCLUDE (passport_number),
        lead(valid_from) OVER versions AS valid_to, lead(valid_from) OVER versions IS NULL AS is_current
    FROM (
        FROM sighting
        QUALIFY email IS DISTINCT FROM lag(email) OVER (PARTITION BY passport_number ORDER BY valid_from)
    )
    WINDOW versions AS (PARTITION BY passport_number ORDER BY valid_from)
)"""

DIM_PASSENGER_CONTENT = f"""
WITH {_SIGHTINGS}
SELECT *, NULL::DATE AS valid_to, true AS is_current FROM sighting
QUALIFY valid_from = min(valid_from) OVER (PARTITION BY passport_number, email)
"""

PASSENGER_HISTORY = f"WITH {_SIGHTINGS} FROM history"

BOOKING_PASSENGER_AS_OF = f"""
WITH {_SIGHTINGS}
SELECT booking_ref, passenger_passport, booked_on,
    max(version_no) FILTER (version_no = 1 OR valid_from <= booked_on) AS version_no,
    arg_max(email, version_no) FILTER (version_no = 1 OR valid_from <= booked_on) AS email
FROM (SELECT *, timezone('UTC', booked_at)::DATE AS booked_on FROM merged_booking)
LEFT JOIN history ON passport_number = passenger_passport
GROUP BY 1, 2, 3
"""

FACT_TICKET_SALES_CONTENT = f"""
WITH {FIRST_LOAD}
SELECT ticket_number, {_TIME_ID}, passenger_passport AS passport_number, route_code, airline_code, tail_number,
    flight_number, booking_ref, cabin_class, price, baggage_kg, ticket_status, payment_method, payment_status
FROM sale_1
"""

FACT_FLIGHT_PERFORMANCE_CONTENT = f"""
WITH {FIRST_LOAD}
SELECT flight_number, {_TIME_ID}, route_code, airline_code, tail_number, status, delay_minutes, tickets_sold,
    total_revenue
FROM flight_sales SEMI JOIN flight_1 USING (flight_number, scheduled_date)
"""

BRIDGE_TICKET_SERVICE = f"WITH {FIRST_LOAD} SELECT * EXCLUDE (load_no) FROM link_1"

FACT_TICKET_SERVICE_CONTENT = f"""
WITH {BOTH_LOADS}
SELECT ticket_number, service_code, {_TIME_ID}, passenger_passport AS passport_number, quantity, price_paid, load_no
FROM purchase_2
"""

TICKET_SALES_INCREMENT_CONTENT = f"""
WITH {BOTH_LOADS}
SELECT ticket_number, {_TIME_ID}, passport_number, email, route_code, price, ticket_status,
    ticket_number IN (SELECT ticket_number FROM ticket) AS was_stored
FROM sale_2 JOIN merged_passenger ON passport_number = passenger_passport WHERE load_no = 2
"""

RESTATE_FLIGHT_PERFORMANCE = f"""
WITH {BOTH_LOADS},
restated AS (
    SELECT flight_number, scheduled_date, status, delay_minutes, count(price) AS tickets_sold,
        coalesce(sum(price), 0)::DECIMAL(20,2) AS total_revenue
    FROM merged_flight SEMI JOIN flight_2 USING (flight_number, scheduled_date)
    LEFT JOIN (FROM merged_ticket JOIN merged_booking USING (booking_ref) WHERE ticket_status <> 'CANCELLED')
        USING (flight_number, scheduled_date)
    GROUP BY ALL
)
SELECT flight_number, {_TIME_ID}, new.status, new.delay_minutes, new.tickets_sold, new.total_revenue,
    CASE WHEN old.status IS NULL THEN 'inserted'
         WHEN (new.status, new.delay_minutes, new.tickets_sold, new.total_revenue)
            = (old.status, old.delay_minutes, old.tickets_sold, old.total_revenue) THEN 'unchanged'
         ELSE 'updated' END AS change_kind
FROM restated new
LEFT JOIN (FROM flight_sales SEMI JOIN flight_1 USING (flight_number, scheduled_date)) old
    USING (flight_number, scheduled_date)
"""
