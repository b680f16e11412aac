-- Cancellations per origin airport and month, with the weather-caused part.
WITH cur AS (
    SELECT * FROM flight_legs
    QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1
)
SELECT origin_airport_id, origin, year, month, count(*) AS legs,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled,
       count(*) FILTER (WHERE cancelled = 1 AND cancellation_code = 'B') AS weather_cancelled,
       count(*) FILTER (WHERE cancelled = 1)::DOUBLE / count(*) AS cancel_rate
FROM cur GROUP BY ALL
