"""DuckDB reference queries that define the expected results of the reports."""

from skyledger.model import OPERATIONAL
from skyledger.sources.sql import ACTIVE_TICKETS_CTE, PLACE_CTES, union_all_sql
from skyledger.warehouse.sql import FIRST_LOAD

_SOLD = f"""{FIRST_LOAD},
sold AS (
    SELECT *, date_trunc('month', scheduled_date)::DATE AS flight_month FROM sale_1 WHERE ticket_status <> 'CANCELLED'
)"""
_TOTALS = "count(*) AS tickets_sold, sum(price)::DECIMAL(20,2) AS total_revenue"


def _rounded_mean_sql(amount: str, count: str) -> str:
    """Build SQL for a mean rounded half up, using integer arithmetic because DuckDB divides decimals as doubles."""
    return f"(((200 * ({amount}))::HUGEINT + {count}) // (2 * {count}))::DECIMAL(30,0) * 0.01"


ROUTE_REVENUE = f"""
WITH {ACTIVE_TICKETS_CTE}
SELECT route_code,
    (SELECT airport_name FROM airport WHERE iata_code = origin_airport) AS origin,
    (SELECT airport_name FROM airport WHERE iata_code = destination_airport) AS destination,
    tickets_sold, total_revenue
FROM (SELECT route_code, {_TOTALS} FROM live JOIN flight USING (flight_number, scheduled_date) GROUP BY 1)
JOIN route USING (route_code)
SEMI JOIN airport a ON a.iata_code = origin_airport SEMI JOIN airport b ON b.iata_code = destination_airport
"""

PASSENGER_ACTIVITY = f"""
WITH {ACTIVE_TICKETS_CTE}
SELECT passport_number, first_name, last_name, nationality, count(*) AS total_flights,
    sum(price)::DECIMAL(20,2) AS total_spent
FROM live JOIN passenger ON passport_number = passenger_passport GROUP BY ALL
"""

DELAYED_FLIGHTS = """
SELECT flight_number, scheduled_date, route_code, airline_name, delay_minutes, status
FROM flight SEMI JOIN route USING (route_code) JOIN airline ON iata_code = airline_code WHERE delay_minutes > 0
"""

ROW_COUNT_AUDIT = f"WITH {PLACE_CTES} " + union_all_sql(
    f"SELECT '{name}' AS tbl, count(*) AS count FROM {name}"
    for name in sorted(OPERATIONAL)
)

MONTHLY_REVENUE = f"""
WITH {_SOLD}
SELECT year(flight_month)::SMALLINT AS year, month(flight_month)::SMALLINT AS month_num,
    rpad(monthname(flight_month), 9, ' ') AS month_name, {_TOTALS}
FROM sold GROUP BY ALL
"""

AIRLINE_REVENUE = f"""
WITH {_SOLD}
SELECT airline_name, country_name, {_TOTALS},
    ({_rounded_mean_sql("sum(price)", "count(*)")})::DECIMAL(10,2) AS avg_ticket_price
FROM sold JOIN airline ON iata_code = airline_code JOIN country USING (country_code) GROUP BY ALL
"""

ROUTE_CABIN_SALES = f"""
WITH {_SOLD},
served AS (FROM airport JOIN city USING (city_code))
SELECT route_code, a.city_name AS origin_city, b.city_name AS destination_city, cabin_class, {_TOTALS}
FROM sold JOIN route USING (route_code)
JOIN served a ON a.iata_code = origin_airport JOIN served b ON b.iata_code = destination_airport
GROUP BY ALL
"""

REVENUE_ROLLUP = f"""
WITH {_SOLD}
SELECT year, quarter, month_num, airline_code, cabin_class, {_TOTALS},
    count(DISTINCT passenger_passport) AS passengers
FROM (
    SELECT *, year(flight_month)::INT AS year, quarter(flight_month)::INT AS quarter,
        month(flight_month)::INT AS month_num
    FROM sold
)
GROUP BY ROLLUP (year, quarter, month_num), CUBE (airline_code, cabin_class) HAVING count(*) > 0
"""

MONTHLY_AIRLINE_GROWTH = f"""
WITH {_SOLD},
calendar AS (
    SELECT airline_code,
        unnest(generate_series(min(flight_month), max(flight_month), INTERVAL 1 MONTH))::DATE AS flight_month
    FROM sold GROUP BY 1
),
monthly AS (
    SELECT airline_code, flight_month, coalesce(sum(price), 0)::DECIMAL(20,2) AS total_revenue
    FROM calendar LEFT JOIN sold USING (airline_code, flight_month) GROUP BY ALL
)
SELECT now.*,
    (sum(now.total_revenue) OVER (PARTITION BY now.airline_code, year(now.flight_month) ORDER BY now.flight_month))
        ::DECIMAL(20,2) AS year_to_date,
    prior.total_revenue AS prior_year_revenue,
    (now.total_revenue - prior.total_revenue)::DOUBLE / nullif(prior.total_revenue, 0) AS growth
FROM monthly now LEFT JOIN monthly prior
    ON prior.airline_code = now.airline_code AND prior.flight_month = now.flight_month - INTERVAL 1 YEAR
"""

TOP_ROUTES_PER_AIRLINE = f"""
WITH {_SOLD}
SELECT airline_code,
    (row_number() OVER (PARTITION BY airline_code ORDER BY total_revenue DESC, route_code))::INT AS route_rank,
    route_code, tickets_sold, total_revenue,
    tickets_sold / sum(tickets_sold) OVER (PARTITION BY route_code) AS market_share
FROM (SELECT airline_code, route_code, {_TOTALS} FROM sold GROUP BY ALL)
QUALIFY route_rank <= 5
"""

ANCILLARY_REVENUE = f"""
WITH {FIRST_LOAD}
SELECT date_trunc('month', scheduled_date)::DATE AS flight_month, category,
    count(DISTINCT ticket_number) FILTER (is_live) AS tickets,
    coalesce(sum(quantity) FILTER (is_live), 0)::BIGINT AS units,
    coalesce(sum(price_paid) FILTER (is_live), 0)::DECIMAL(20,2) AS service_revenue,
    coalesce(sum(quantity * base_price) FILTER (is_live), 0)::DECIMAL(20,2) AS list_value,
    coalesce(sum(price_paid) FILTER (NOT is_live), 0)::DECIMAL(20,2) AS cancelled_amount
FROM ticket_service JOIN service USING (service_code)
JOIN (SELECT *, ticket_status <> 'CANCELLED' AS is_live FROM sale_1) USING (ticket_number)
GROUP BY ALL
"""

SERVICE_ATTACH_RATE = f"""
WITH {_SOLD}
SELECT airline_code, cabin_class, count(*) AS tickets_sold, count(paid) AS tickets_with_service,
    count(paid) / count(*) AS attach_rate, sum(price)::DECIMAL(20,2) AS fare_revenue,
    coalesce(sum(paid), 0)::DECIMAL(20,2) AS service_revenue,
    ({_rounded_mean_sql("sum(price) + coalesce(sum(paid), 0)", "count(*)")})::DECIMAL(20,2) AS revenue_per_ticket
FROM sold LEFT JOIN (SELECT ticket_number, sum(price_paid) AS paid FROM link_1 GROUP BY 1) USING (ticket_number)
GROUP BY ALL
"""

AIRLINE_PUNCTUALITY = f"""
WITH {FIRST_LOAD}
SELECT airline_code, date_trunc('month', scheduled_date)::DATE AS flight_month, count(*) AS flights,
    count(*) FILTER (status = 'CANCELLED') AS cancelled_flights,
    count(*) FILTER (delay_minutes > 0) AS delayed_flights,
    avg(delay_minutes) FILTER (delay_minutes > 0) AS mean_delay,
    list(delay_minutes ORDER BY delay_minutes)[(9 * count(*) + 9) // 10]::INT AS p90_delay,
    coalesce(sum(tickets_sold) FILTER (delay_minutes > 0), 0)::BIGINT AS delayed_tickets
FROM flight_sales SEMI JOIN flight_1 USING (flight_number, scheduled_date) GROUP BY ALL
"""

COUNTRY_PAIR_SALES = f"""
WITH {_SOLD},
located AS (SELECT iata_code, country_code FROM airport JOIN city USING (city_code)),
pair AS (
    SELECT year(scheduled_date)::INT AS year, origin.country_code AS origin_country,
        destination.country_code AS destination_country, count(DISTINCT route_code) AS routes, {_TOTALS},
        sum(distance_km)::BIGINT AS passenger_km
    FROM sold JOIN route USING (route_code)
    JOIN located origin ON origin.iata_code = origin_airport
    JOIN located destination ON destination.iata_code = destination_airport
    GROUP BY ALL
)
SELECT *, tickets_sold / sum(tickets_sold) OVER (PARTITION BY year, origin_country) AS ticket_share FROM pair
"""

WEEKDAY_DEMAND = f"""
WITH {FIRST_LOAD}
SELECT flight_sales.airline_code, dayofweek(scheduled_date)::SMALLINT AS day_of_week,
    rpad(dayname(scheduled_date), 9, ' ') AS day_name, isodow(scheduled_date) > 5 AS is_weekend,
    count(*) AS flights, sum(total_seats)::BIGINT AS seats, sum(tickets_sold)::BIGINT AS tickets_sold,
    sum(total_revenue)::DECIMAL(20,2) AS total_revenue, sum(tickets_sold) / sum(total_seats) AS load_factor
FROM flight_sales SEMI JOIN flight_1 USING (flight_number, scheduled_date) JOIN aircraft USING (tail_number)
WHERE status <> 'CANCELLED' GROUP BY 1, 2, 3, 4
"""

REVENUE_IN_ONE_CURRENCY = f"""
WITH {_SOLD},
paid AS (
    SELECT flight_month, price, timezone('UTC', booked_at)::DATE AS day,
        translate(currency, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code
    FROM sold
),
converted AS (
    SELECT flight_month, round(price::DECIMAL(24,2) * if(code = 'EUR', 1, eur_per_unit), 2) AS euros
    FROM paid ASOF LEFT JOIN (FROM exchange_rate WHERE eur_per_unit > 0) ON code = currency AND day >= rate_date
)
SELECT year(flight_month)::SMALLINT AS year, month(flight_month)::SMALLINT AS month_num,
    rpad(monthname(flight_month), 9, ' ') AS month_name, count(*) AS tickets_sold,
    count(*) - count(euros) AS tickets_unconverted, coalesce(sum(euros), 0)::DECIMAL(20,2) AS revenue_eur
FROM converted GROUP BY ALL
"""
