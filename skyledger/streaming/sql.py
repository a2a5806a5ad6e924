"""DuckDB SQL for the expected output of each streaming job once all input has been processed."""

from skyledger.sources.sql import FEED_CTES, PLACE_CTES
from skyledger.warehouse.sql import FIRST_LOAD

STREAM_TICKET_UPSERT = f"""
WITH {PLACE_CTES}, {FEED_CTES}
FROM merged_ticket LEFT JOIN (
    SELECT ticket_number, last(line_id ORDER BY delivery_date, line_id) AS last_line_id FROM valid_ticket GROUP BY 1
) USING (ticket_number)
"""

STREAM_SALES_FACT = f"""
WITH {FIRST_LOAD}
SELECT airline_code, date_trunc('month', scheduled_date)::DATE AS flight_month, count(*) AS fact_rows,
    count(*) FILTER (ticket_status <> 'CANCELLED') AS tickets_sold,
    coalesce(sum(price) FILTER (ticket_status <> 'CANCELLED'), 0)::DECIMAL(20,2) AS total_revenue
FROM sale_1 GROUP BY ALL
"""

STREAM_WEEKLY_BOOKINGS = """
SELECT timezone('UTC', (booked_on - days_back)::TIMESTAMP) AS window_start, currency, count(*) AS bookings,
    sum(total_amount)::DECIMAL(20,2) AS booked_amount, count(*) FILTER (payment_status = 'FAILED') AS failed_bookings
FROM (SELECT *, timezone('UTC', booked_at)::DATE AS booked_on, unnest(range(7))::INT AS days_back FROM booking)
GROUP BY ALL
"""

STREAM_BOOKING_SESSIONS = """
WITH marked AS (
    SELECT *, booked_at <= lag(booked_at) OVER (PARTITION BY passenger_passport ORDER BY booked_at, booking_ref)
        + INTERVAL 30 MINUTES AS continues
    FROM booking
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
        OVER (PARTITION BY passenger_passport ORDER BY booked_at, booking_ref) AS number
    FROM marked
)
SELECT passenger_passport, min(booked_at) AS session_start, max(booked_at) AS session_end, count(*) AS bookings,
    count(*) FILTER (payment_status = 'FAILED') AS failed_bookings
FROM numbered GROUP BY passenger_passport, number
"""

STREAM_TICKET_BOOKING_MATCH = f"""
WITH {PLACE_CTES}, {FEED_CTES}
SELECT t.line_id AS ticket_line_id, b.line_id AS booking_line_id, ticket_number, t.booking_ref, payment_status,
    (b.delivery_date - t.delivery_date)::INT AS lag_days
FROM valid_ticket t LEFT JOIN valid_booking b
    ON b.booking_ref = t.booking_ref AND b.delivery_date BETWEEN t.delivery_date - 7 AND t.delivery_date + 7
"""

STREAM_FLIGHT_STATUS_CHANGES = f"""
WITH {PLACE_CTES}, {FEED_CTES}
SELECT line_id, flight_number, scheduled_date, lag(status) OVER states AS old_status, status AS new_status,
    lag(delay_minutes) OVER states AS old_delay, delay_minutes AS new_delay
FROM (FROM flight UNION ALL BY NAME FROM valid_flight)
WINDOW states AS (PARTITION BY flight_number, scheduled_date ORDER BY delivery_date NULLS FIRST, line_id)
QUALIFY line_id IS NOT NULL AND (old_status IS DISTINCT FROM new_status OR old_delay IS DISTINCT FROM new_delay)
"""
