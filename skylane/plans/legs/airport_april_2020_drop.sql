-- Operated departures per airport in April 2020 against April 2019.
WITH cur AS (
    SELECT * FROM flight_legs
    QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1
),
c AS (
    SELECT origin_airport_id, count(*) FILTER (WHERE year = 2019) AS d19, count(*) FILTER (WHERE year = 2020) AS d20
    FROM cur WHERE cancelled = 0 AND month = 4 AND year IN (2019, 2020) GROUP BY origin_airport_id
)
SELECT c.origin_airport_id, a.state_abr, c.d19 AS departures_2019, c.d20 AS departures_2020,
       c.d20::DOUBLE / nullif(c.d19, 0) AS ratio
FROM c LEFT JOIN airports a ON a.airport_id = c.origin_airport_id
