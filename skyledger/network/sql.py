"""Reference DuckDB SQL queries that define the expected results of the operations and network analyses."""

from skyledger.sources.sql import ACTIVE_TICKETS_CTE

_OPERATED = "operated AS (FROM flight JOIN route USING (route_code) WHERE status <> 'CANCELLED')"
_FLYING_ORDER = "ORDER BY departure_time, flight_number, scheduled_date"

SEAT_CONFLICTS = f"""
WITH {ACTIVE_TICKETS_CTE}
SELECT ticket_number, flight_number, scheduled_date, seat_number, count(*) OVER seat AS holders,
    (row_number() OVER (seat ORDER BY booked_at, ticket_number))::INT AS claim_rank
FROM live WINDOW seat AS (PARTITION BY flight_number, scheduled_date, seat_number) QUALIFY holders > 1
"""

AIRCRAFT_TURNAROUNDS = f"""
WITH {_OPERATED}
SELECT * EXCLUDE (has_moved),
    CASE WHEN ground_minutes IS NULL THEN 'first' WHEN ground_minutes < 0 THEN 'overlap'
         WHEN has_moved THEN 'moved' ELSE 'ok' END AS link
FROM (
    SELECT flight_number, scheduled_date, tail_number, lag(flight_number) OVER tail AS previous_flight_number,
        floor((epoch_us(departure_time) - epoch_us(lag(arrival_time) OVER tail)) / 60e6)::BIGINT AS ground_minutes,
        origin_airport <> lag(destination_airport) OVER tail AS has_moved
    FROM operated WINDOW tail AS (PARTITION BY tail_number {_FLYING_ORDER})
)
"""

DELAY_CHAINS = f"""
WITH marked AS (
    SELECT *, lag(CASE WHEN delay_minutes > 0 THEN arrival_time + to_minutes(delay_minutes::INT + 30) END)
        OVER (PARTITION BY tail_number {_FLYING_ORDER}) > departure_time AS continues
    FROM flight WHERE status <> 'CANCELLED'
),
chained AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY tail_number {_FLYING_ORDER}) AS chain
    FROM marked WHERE delay_minutes > 0
)
SELECT first(flight_number {_FLYING_ORDER}) AS flight_number, first(scheduled_date {_FLYING_ORDER}) AS scheduled_date,
    tail_number, first(delay_minutes {_FLYING_ORDER})::INT AS root_delay, count(*) AS flights,
    sum(delay_minutes)::BIGINT AS total_delay
FROM chained GROUP BY tail_number, chain
"""

HUB_CONNECTIONS = f"""
WITH {_OPERATED}
SELECT a.flight_number, a.scheduled_date, a.destination_airport AS hub_airport, count(b.status) AS connections,
    count(*) FILTER (a.airline_code = b.airline_code) AS same_airline,
    count(DISTINCT b.destination_airport) AS destinations,
    (min(epoch_us(b.departure_time) - epoch_us(a.arrival_time)) // 60000000)::INT AS min_wait_minutes
FROM operated a LEFT JOIN operated b
    ON b.origin_airport = a.destination_airport AND b.destination_airport <> a.origin_airport
    AND b.departure_time BETWEEN a.arrival_time + INTERVAL 45 MINUTES AND a.arrival_time + INTERVAL 240 MINUTES
GROUP BY ALL
"""

# DuckDB also lists abbreviations such as PST as time zones, so restrict three-letter names to valid IANA zones.
AIRPORT_HOURLY_TRAFFIC = f"""
WITH {ACTIVE_TICKETS_CTE},
zone AS (
    SELECT name FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%'
        AND (length(name) <> 3 OR name SIMILAR TO 'CET|EET|EST|GMT|HST|MET|MST|PRC|RO.|UCT|UTC|WET')
),
movement AS (
    SELECT tickets_sold, unnest([origin_airport, destination_airport]) AS iata_code,
        unnest([departure_time, arrival_time]) AS instant, unnest([true, false]) AS is_departure
    FROM flight_sales JOIN route USING (route_code) WHERE status <> 'CANCELLED'
)
SELECT iata_code, hour(timezone(name, instant))::INT AS local_hour, count(*) FILTER (is_departure) AS departures,
    count(*) FILTER (NOT is_departure) AS arrivals, sum(tickets_sold)::BIGINT AS passengers
FROM movement JOIN airport USING (iata_code) LEFT JOIN zone ON name = airport.timezone GROUP BY ALL
"""

PASSENGER_JOURNEYS = f"""
WITH {ACTIVE_TICKETS_CTE},
leg AS (
    SELECT *,
        origin_airport = lag(destination_airport) OVER trip AND destination_airport <> lag(origin_airport) OVER trip
        AND epoch_us(departure_time) - epoch_us(lag(arrival_time) OVER trip) BETWEEN 0 AND 21600000000 AS continues
    FROM (SELECT DISTINCT passenger_passport, flight_number, scheduled_date FROM live)
    JOIN flight USING (flight_number, scheduled_date) JOIN route USING (route_code)
    WINDOW trip AS (PARTITION BY passenger_passport {_FLYING_ORDER})
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY passenger_passport {_FLYING_ORDER}) AS number
    FROM leg
),
journey AS (
    SELECT passenger_passport, first(origin_airport {_FLYING_ORDER}) AS origin_airport,
        last(destination_airport {_FLYING_ORDER}) AS destination_airport, count(*)::INT AS legs
    FROM numbered GROUP BY passenger_passport, number
)
SELECT origin_airport, destination_airport, legs, count(*) AS journeys,
    count(DISTINCT passenger_passport) AS passengers
FROM journey GROUP BY ALL
"""

SHORTEST_ROUTE_DISTANCES = """
WITH RECURSIVE link AS (FROM route WHERE distance_km > 0),
walk AS (
    SELECT origin_airport, destination_airport, 1 AS legs, distance_km::BIGINT AS km FROM link
    UNION ALL
    SELECT walk.origin_airport, link.destination_airport, legs + 1, min(km + distance_km)
    FROM walk JOIN link ON link.origin_airport = walk.destination_airport
    WHERE legs < (SELECT count(DISTINCT origin_airport) FROM link)
    GROUP BY 1, 2, 3
)
SELECT origin_airport, destination_airport, min(legs) AS min_legs, min(km) AS min_km, min(distance_km)::INT AS direct_km
FROM walk LEFT JOIN link USING (origin_airport, destination_airport)
WHERE origin_airport <> destination_airport GROUP BY ALL
"""

EARLIEST_ARRIVALS = f"""
WITH RECURSIVE {_OPERATED},
itinerary AS (
    SELECT scheduled_date, origin_airport, destination_airport, arrival_time, 1 AS legs FROM operated
    UNION
    SELECT a.scheduled_date, a.origin_airport, b.destination_airport, b.arrival_time, legs + 1
    FROM itinerary a JOIN operated b ON b.scheduled_date = a.scheduled_date AND b.origin_airport = a.destination_airport
        AND b.departure_time >= a.arrival_time + INTERVAL 45 MINUTES
)
SELECT scheduled_date, origin_airport, destination_airport, min(arrival_time) AS earliest_arrival, min(legs) AS min_legs
FROM itinerary WHERE origin_airport <> destination_airport GROUP BY ALL
"""

FLEET_UTILIZATION = """
WITH span AS (
    SELECT tail_number, epoch_us(departure_time) AS leaves, epoch_us(arrival_time) AS lands
    FROM flight WHERE status <> 'CANCELLED'
),
stretch AS (
    SELECT *, lead(instant) OVER (PARTITION BY tail_number ORDER BY instant) - instant AS micros,
        (
            SELECT count(*) FROM span
            WHERE span.tail_number = edge.tail_number AND leaves <= instant AND instant < lands
        ) AS airborne
    FROM (SELECT DISTINCT tail_number, unnest([leaves, lands]) AS instant FROM span) edge
)
FROM (
    SELECT tail_number, count(*) AS flights, (sum(lands - leaves) // 60000000)::BIGINT AS scheduled_minutes
    FROM span GROUP BY 1
) JOIN (
    SELECT tail_number, (sum(micros) // 60000000)::BIGINT AS busy_minutes, max(airborne) AS peak_flights
    FROM stretch WHERE airborne > 0 GROUP BY 1
) USING (tail_number)
"""

MISSED_CONNECTIONS = f"""
WITH {ACTIVE_TICKETS_CTE},
transfer AS (
    SELECT origin_airport, scheduled_date, 'CANCELLED' IN (status, lag(status) OVER trip) AS cancelled,
        epoch_us(departure_time) - epoch_us(lag(arrival_time) OVER trip) AS planned,
        60000000 * (delay_minutes::BIGINT - lag(delay_minutes) OVER trip) AS gained
    FROM (SELECT DISTINCT passenger_passport, flight_number, scheduled_date FROM live)
    JOIN flight USING (flight_number, scheduled_date) JOIN route USING (route_code)
    WINDOW trip AS (PARTITION BY passenger_passport {_FLYING_ORDER})
    QUALIFY origin_airport = lag(destination_airport) OVER trip AND destination_airport <> lag(origin_airport) OVER trip
)
SELECT origin_airport AS hub_airport, date_trunc('month', scheduled_date)::DATE AS flight_month,
    count(*) AS connections, count(*) FILTER (cancelled) AS broken_by_cancellation,
    count(*) FILTER (NOT cancelled AND planned + gained < 2700000000 AND planned >= 2700000000) AS broken_by_delay,
    count(*) FILTER (NOT cancelled AND greatest(planned + gained, planned) < 2700000000) AS too_short_as_booked,
    (broken_by_cancellation + broken_by_delay + too_short_as_booked) / connections AS missed_share
FROM transfer WHERE planned BETWEEN 0 AND 21600000000 GROUP BY 1, 2
"""
