-- Hours that each carrier's passengers lost to late arrivals, by month.
WITH cur AS (
    SELECT * FROM flight_legs QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1
),
late AS (
    SELECT op_unique_carrier AS c, origin_airport_id AS o, dest_airport_id AS d, year, month, avg(greatest(arr_delay, 0)) AS late
    FROM cur WHERE cancelled = 0 AND arr_delay IS NOT NULL GROUP BY ALL
),
flown AS (
    SELECT unique_carrier AS c, origin_airport_id AS o, dest_airport_id AS d, year, month, sum(passengers) AS p
    FROM (SELECT DISTINCT ON (segment_id) * FROM segment_traffic)
    WHERE class = 'F' AND data_source IN ('DU', 'DF') GROUP BY ALL
),
sums AS (
    SELECT c, year, month, sum(p) AS passengers, coalesce(sum(p) FILTER (late IS NOT NULL), 0) AS covered, sum(p * late) / 60 AS hours
    FROM flown LEFT JOIN late USING (c, o, d, year, month) GROUP BY ALL HAVING sum(p) > 0
)
SELECT c AS unique_carrier, year, month, passengers, covered AS covered_passengers,
       CASE WHEN covered > 0 THEN hours END AS delay_hours, CASE WHEN covered > 0 THEN 60 * hours / covered END AS minutes_per_passenger
FROM sums
