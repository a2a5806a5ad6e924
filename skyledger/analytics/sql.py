"""DuckDB reference SQL for the commercial analytics queries that return exact results."""

from skyledger.sources.sql import ACTIVE_TICKETS_CTE

BOOKING_AMOUNT_MISMATCHES = """
SELECT booking_ref, total_amount, count(price) AS tickets, coalesce(sum(price), 0)::DECIMAL(20,2) AS ticket_total,
    (total_amount - ticket_total)::DECIMAL(20,2) AS difference,
    CASE WHEN tickets > 0 THEN 'amount' ELSE 'no_ticket' END AS problem
FROM booking LEFT JOIN ticket USING (booking_ref)
GROUP BY booking_ref, total_amount, payment_status
HAVING sum(price) <> total_amount OR (count(price) = 0 AND payment_status = 'PAID')
"""

PAYMENT_MIX = """
SELECT date_trunc('month', timezone('UTC', booked_at))::DATE AS booked_month, currency, payment_method,
    count(*) AS bookings,
    coalesce(sum(total_amount) FILTER (payment_status = 'PAID'), 0)::DECIMAL(20,2) AS paid_amount,
    coalesce(sum(total_amount) FILTER (payment_status = 'PENDING'), 0)::DECIMAL(20,2) AS pending_amount,
    coalesce(sum(total_amount) FILTER (payment_status = 'REFUNDED'), 0)::DECIMAL(20,2) AS refunded_amount,
    coalesce(sum(total_amount) FILTER (payment_status = 'FAILED'), 0)::DECIMAL(20,2) AS failed_amount,
    count(*) FILTER (payment_status = 'FAILED') / count(*) AS failure_rate
FROM booking GROUP BY ALL
"""

UNFLOWN_REVENUE = f"""
WITH {ACTIVE_TICKETS_CTE},
candidate AS (
    SELECT *, last_day(unnest(generate_series(date_trunc('month', booked_on), scheduled_date, INTERVAL 1 MONTH)))
        AS month_end
    FROM live JOIN flight USING (flight_number, scheduled_date)
)
SELECT month_end, airline_code, currency, count(*) AS open_tickets, sum(price)::DECIMAL(20,2) AS open_amount
FROM candidate WHERE booked_on <= month_end AND scheduled_date > month_end GROUP BY ALL
"""

ROUTE_YIELD = f"""
WITH {ACTIVE_TICKETS_CTE}
SELECT *, passenger_km / nullif(seat_km, 0) AS load_factor,
    total_revenue::DOUBLE / nullif(passenger_km, 0) AS revenue_per_km
FROM (
    SELECT route_code, year(scheduled_date)::INT AS year, count(*) AS flights,
        sum(total_seats::BIGINT * distance_km)::BIGINT AS seat_km,
        sum(tickets_sold * distance_km)::BIGINT AS passenger_km, sum(total_revenue)::DECIMAL(20,2) AS total_revenue
    FROM flight_sales JOIN route USING (route_code) JOIN aircraft USING (tail_number)
    WHERE status <> 'CANCELLED' GROUP BY ALL
)
"""

CABIN_LOAD_FACTOR = f"""
WITH {ACTIVE_TICKETS_CTE},
cabin AS (
    SELECT flight_number, scheduled_date, unnest(['ECONOMY', 'BUSINESS', 'FIRST']) AS cabin_class,
        unnest([economy_seats, business_seats, first_seats])::INT AS seats
    FROM flight JOIN aircraft USING (tail_number)
)
SELECT flight_number, scheduled_date, cabin_class, seats, count(price) AS tickets_sold,
    count(price) / nullif(seats, 0) AS load_factor, greatest(count(price) - seats, 0) AS oversold
FROM cabin LEFT JOIN live USING (flight_number, scheduled_date, cabin_class)
GROUP BY 1, 2, 3, 4 HAVING seats > 0 OR count(price) > 0
"""

BOOKING_CURVE = f"""
WITH {ACTIVE_TICKETS_CTE},
reading AS (
    SELECT *, greatest(scheduled_date - booked_on, 0) AS lead_days,
        unnest([0, 1, 3, 7, 14, 30, 60, 90, 180]) AS days_before
    FROM live JOIN flight USING (flight_number, scheduled_date)
)
SELECT route_code, cabin_class, days_before, count(*) FILTER (lead_days >= days_before) AS tickets_booked,
    coalesce(sum(price) FILTER (lead_days >= days_before), 0)::DECIMAL(20,2) AS revenue_booked,
    tickets_booked / count(*) AS share_booked
FROM reading GROUP BY 1, 2, 3
"""

PASSENGER_COHORTS = """
WITH dated AS (
    SELECT passenger_passport, date_trunc('month', timezone('UTC', booked_at))::DATE AS booked_month FROM booking
),
cohort AS (SELECT passenger_passport, min(booked_month) AS cohort_month FROM dated GROUP BY 1),
size AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, booked_month)::INT AS months_since, count(*) AS bookings,
    count(DISTINCT passenger_passport) AS active_passengers, cohort_size, active_passengers / cohort_size AS retention
FROM dated JOIN cohort USING (passenger_passport) JOIN size USING (cohort_month) GROUP BY 1, 2, cohort_size
"""

PASSENGER_ROLLING_SPEND = """
SELECT booking_ref, passenger_passport, currency, count(*) OVER last_year AS bookings_365d,
    (sum(total_amount) OVER last_year)::DECIMAL(20,2) AS spend_365d
FROM booking WHERE payment_status = 'PAID'
WINDOW last_year AS (
    PARTITION BY passenger_passport, currency ORDER BY epoch_us(booked_at)
    RANGE BETWEEN 365 * 86400000000 - 1 PRECEDING AND CURRENT ROW
)
"""

PASSENGER_IDENTITY_CLUSTERS = """
WITH RECURSIVE trait AS (
    SELECT passport_number, unnest([
        CASE WHEN phone <> '' THEN ['phone', phone] END,
        ['email', lower(email)],
        [date_of_birth::VARCHAR, lower(trim(first_name, ' ')), lower(trim(last_name, ' '))]
    ]) AS trait
    FROM passenger
),
link AS (SELECT DISTINCT a.passport_number AS a, b.passport_number AS b FROM trait a JOIN trait b USING (trait)),
reach AS (FROM link UNION SELECT reach.a, link.b FROM reach JOIN link ON link.a = reach.b)
SELECT a AS passport_number, min(b) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY 1
"""

SERVICE_BUNDLES = """
WITH RECURSIVE everything AS (SELECT count(DISTINCT ticket_number) AS all_baskets FROM ticket_service),
subset AS (
    SELECT ticket_number, [service_code] AS items FROM ticket_service
    UNION ALL
    SELECT ticket_number, list_append(items, service_code)
    FROM subset JOIN ticket_service USING (ticket_number) WHERE service_code > items[-1]
),
counted AS (SELECT items, count(*) AS baskets FROM subset GROUP BY 1),
member AS (
    SELECT *, unnest(items) AS consequent FROM counted
    WHERE len(items) > 1 AND baskets >= 5 AND 1000 * baskets >= (FROM everything)
),
rule AS (SELECT *, [item FOR item IN items IF item <> consequent] AS rest FROM member)
SELECT array_to_string(rest, '+') AS antecedent, consequent, rule.baskets, rule.baskets / a.baskets AS confidence,
    confidence / (c.baskets / (FROM everything)) AS lift
FROM rule JOIN counted a ON a.items = rest JOIN counted c ON c.items = [consequent]
"""


def _filtered_revenue_sql(condition: str) -> str:
    return f"coalesce(sum(price) FILTER ({condition}), 0)::DECIMAL(20,2)"


REVENUE_AT_RISK = f"""
WITH {ACTIVE_TICKETS_CTE}
SELECT airline_code, date_trunc('month', scheduled_date)::DATE AS flight_month, currency, count(*) AS tickets_sold,
    sum(price)::DECIMAL(20,2) AS total_revenue,
    {_filtered_revenue_sql("status <> 'CANCELLED' AND payment_status = 'PAID'")} AS secure_revenue,
    {_filtered_revenue_sql("status <> 'CANCELLED' AND payment_status = 'PENDING'")} AS pending_revenue,
    {_filtered_revenue_sql("status <> 'CANCELLED' AND payment_status NOT IN ('PAID', 'PENDING')")} AS unpaid_revenue,
    {_filtered_revenue_sql("status = 'CANCELLED'")} AS cancelled_flight_revenue,
    (total_revenue - secure_revenue) / nullif(total_revenue, 0) AS share_at_risk
FROM live JOIN flight USING (flight_number, scheduled_date) GROUP BY 1, 2, 3
"""

DUPLICATE_BOOKINGS = f"""
WITH {ACTIVE_TICKETS_CTE}
SELECT passenger_passport, flight_number, scheduled_date, count(DISTINCT booking_ref) AS bookings, first_booking_ref,
    count(*) FILTER (booking_ref <> first_booking_ref) AS surplus_tickets,
    passenger_passport IN (SELECT passenger_passport FROM booking GROUP BY 1 HAVING count(*) >= 200) AS is_agency
FROM (
    SELECT *, first(booking_ref) OVER (
        PARTITION BY passenger_passport, flight_number, scheduled_date ORDER BY booked_at, booking_ref
    ) AS first_booking_ref
    FROM live
)
GROUP BY 1, 2, 3, 5 HAVING bookings > 1
"""

PASSENGER_VALUE_DECILES = """
WITH spending AS (
    SELECT currency, passenger_passport, count(*) AS bookings, sum(total_amount) AS spend
    FROM booking WHERE payment_status = 'PAID' GROUP BY ALL
),
ranked AS (
    SELECT *, sum(spend) OVER money AS all_spend, count(*) OVER money AS everyone,
        row_number() OVER (money ORDER BY spend DESC, passenger_passport DESC) - 1 AS ahead
    FROM spending WINDOW money AS (PARTITION BY currency)
)
SELECT currency, (ahead * 10 // everyone + 1)::INT AS decile, count(*) AS passengers,
    sum(bookings)::BIGINT AS bookings, min(spend)::DECIMAL(20,2) AS min_spend,
    sum(spend)::DECIMAL(20,2) AS total_spend, sum(spend) / nullif(max(all_spend), 0) AS spend_share
FROM ranked GROUP BY 1, 2
"""
