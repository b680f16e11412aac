-- Clock-derived against reported departure delay per carrier and year.
WITH cur AS (
    SELECT * FROM flight_legs
    QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1
),
m AS (
    SELECT op_unique_carrier, year, dep_delay,
           CASE WHEN dep_time = 2400 OR (dep_time BETWEEN 0 AND 2359 AND dep_time % 100 < 60)
                THEN ((dep_time // 100) * 60 + dep_time % 100) % 1440 END AS a,
           CASE WHEN crs_dep_time = 2400 OR (crs_dep_time BETWEEN 0 AND 2359 AND crs_dep_time % 100 < 60)
                THEN ((crs_dep_time // 100) * 60 + crs_dep_time % 100) % 1440 END AS s
    FROM cur WHERE cancelled = 0
),
d AS (
    SELECT *, CAST(CASE WHEN a >= 1200 AND s < 60 THEN a - s - 1440 WHEN a < 60 AND s >= 1200 THEN a - s + 1440
                        ELSE a - s END AS DOUBLE) AS clock
    FROM m
)
SELECT op_unique_carrier, year, count(*) AS legs, count(*) FILTER (WHERE clock <> dep_delay) AS differing,
       avg(abs(clock - dep_delay)) AS mean_abs_difference
FROM d WHERE clock IS NOT NULL AND dep_delay IS NOT NULL GROUP BY ALL
