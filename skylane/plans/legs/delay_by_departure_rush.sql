-- Departure delays by the number of other legs due out of the airport in the hour before, per year.
WITH cur AS (
    SELECT * FROM flight_legs QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1
),
due AS (
    SELECT origin_airport_id, year(fl_date) AS y, dep_delay,
           (fl_date - DATE '2000-01-01') * 1440 + crs_dep_time // 100 * 60 + crs_dep_time % 100 AS t
    FROM cur
    WHERE cancelled = 0 AND (crs_dep_time = 2400 OR (crs_dep_time BETWEEN 0 AND 2359 AND crs_dep_time % 100 < 60))
),
rushes AS (
    SELECT *, count(*) OVER (PARTITION BY origin_airport_id ORDER BY t RANGE BETWEEN 59 PRECEDING AND CURRENT ROW) - 1 AS rush FROM due
)
SELECT origin_airport_id, CAST(y AS INT) AS year, CAST(rush AS INT) AS rush, count(*) AS legs, avg(dep_delay) AS mean_dep_delay,
       avg(CAST(dep_delay >= 15 AS INT)) AS late_share
FROM rushes WHERE dep_delay IS NOT NULL GROUP BY ALL
