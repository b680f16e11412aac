-- Late-aircraft delay of each chain of legs, under the airport, month and cause of the leg before it.
WITH RECURSIVE cur AS (
    SELECT * FROM flight_legs
    QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1
),
day AS (
    SELECT *, row_number() OVER (PARTITION BY tail_num, fl_date ORDER BY crs_dep_time, leg_id) AS pos
    FROM cur WHERE cancelled = 0 AND tail_num IS NOT NULL
),
handed AS (
    SELECT n.leg_id, p.leg_id AS before_id, n.late_aircraft_delay AS minutes
    FROM day n JOIN day p ON n.tail_num = p.tail_num AND n.fl_date = p.fl_date AND n.pos = p.pos + 1
    WHERE n.late_aircraft_delay > 0 AND p.arr_delay >= 15 AND p.dest_airport_id = n.origin_airport_id
),
chain AS (
    SELECT before_id AS root_id, leg_id, minutes FROM handed WHERE before_id NOT IN (SELECT leg_id FROM handed)
    UNION ALL
    SELECT c.root_id, h.leg_id, h.minutes FROM chain c JOIN handed h ON h.before_id = c.leg_id
),
onward AS (SELECT root_id, count(*) AS legs, sum(minutes) AS minutes FROM chain GROUP BY root_id),
rooted AS (
    SELECT d.*, o.legs, o.minutes,
           greatest(carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay) AS largest
    FROM onward o JOIN day d ON d.leg_id = o.root_id
)
SELECT origin_airport_id, CAST(year(fl_date) AS INT) AS year, CAST(month(fl_date) AS INT) AS month,
       CASE WHEN largest IS NULL OR largest <= 0 THEN 'unknown'
            WHEN carrier_delay = largest THEN 'carrier' WHEN weather_delay = largest THEN 'weather'
            WHEN nas_delay = largest THEN 'nas' WHEN security_delay = largest THEN 'security'
            ELSE 'late_aircraft' END AS cause,
       count(*) AS chains, CAST(sum(legs) AS BIGINT) AS onward_legs, sum(arr_delay) AS root_minutes, sum(minutes) AS onward_minutes
FROM rooted GROUP BY ALL
