-- Share of delay minutes by cause per carrier and year.
WITH cur AS (
    SELECT * FROM flight_legs
    QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1
),
s AS (
    SELECT op_unique_carrier, year, count(carrier_delay) AS delayed_legs,
           coalesce(sum(carrier_delay), 0) AS carrier_minutes, coalesce(sum(weather_delay), 0) AS weather_minutes,
           coalesce(sum(nas_delay), 0) AS nas_minutes, coalesce(sum(security_delay), 0) AS security_minutes,
           coalesce(sum(late_aircraft_delay), 0) AS late_aircraft_minutes
    FROM cur WHERE cancelled = 0 GROUP BY ALL
),
t AS (SELECT *, carrier_minutes + weather_minutes + nas_minutes + security_minutes + late_aircraft_minutes AS total_minutes FROM s)
SELECT *, carrier_minutes / nullif(total_minutes, 0) AS carrier_share, weather_minutes / nullif(total_minutes, 0) AS weather_share,
       nas_minutes / nullif(total_minutes, 0) AS nas_share, security_minutes / nullif(total_minutes, 0) AS security_share,
       late_aircraft_minutes / nullif(total_minutes, 0) AS late_aircraft_share
FROM t
