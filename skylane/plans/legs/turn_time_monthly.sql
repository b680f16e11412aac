-- Scheduled ground time between consecutive legs of an aircraft at the same airport.
WITH cur AS (
    SELECT * FROM flight_legs
    QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1
),
day AS (
    SELECT *, row_number() OVER (PARTITION BY tail_num, fl_date ORDER BY crs_dep_time, leg_id) AS pos,
           ((crs_dep_time // 100) * 60 + crs_dep_time % 100) % 1440 AS dep_m,
           ((crs_arr_time // 100) * 60 + crs_arr_time % 100) % 1440 AS arr_m
    FROM cur
    WHERE cancelled = 0 AND tail_num IS NOT NULL
      AND (crs_dep_time = 2400 OR (crs_dep_time BETWEEN 0 AND 2359 AND crs_dep_time % 100 < 60))
      AND (crs_arr_time = 2400 OR (crs_arr_time BETWEEN 0 AND 2359 AND crs_arr_time % 100 < 60))
),
pairs AS (
    SELECT n.op_unique_carrier, n.year, n.month, ((n.dep_m - p.arr_m) % 1440 + 1440) % 1440 AS turn
    FROM day n JOIN day p ON n.tail_num = p.tail_num AND n.fl_date = p.fl_date AND n.pos = p.pos + 1
    WHERE n.origin = p.dest
)
SELECT op_unique_carrier, year, month, count(*) AS pairs, avg(turn) AS mean_turn,
       CAST(min(turn) AS INTEGER) AS min_turn, CAST(max(turn) AS INTEGER) AS max_turn
FROM pairs GROUP BY ALL
