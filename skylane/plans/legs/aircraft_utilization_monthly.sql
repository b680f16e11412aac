-- Legs, days flown and scheduled block minutes per aircraft and month, with its main carrier.
WITH cur AS (
    SELECT * FROM flight_legs
    QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1
),
legs AS (
    SELECT tail_num, year, month, fl_date, op_unique_carrier,
           ((((crs_arr_time // 100) * 60 + crs_arr_time % 100) % 1440
             - ((crs_dep_time // 100) * 60 + crs_dep_time % 100) % 1440) % 1440 + 1440) % 1440 AS block
    FROM cur
    WHERE cancelled = 0 AND tail_num IS NOT NULL
      AND (crs_dep_time = 2400 OR (crs_dep_time BETWEEN 0 AND 2359 AND crs_dep_time % 100 < 60))
      AND (crs_arr_time = 2400 OR (crs_arr_time BETWEEN 0 AND 2359 AND crs_arr_time % 100 < 60))
),
per_carrier AS (
    SELECT tail_num, year, month, op_unique_carrier, count(*) AS n FROM legs GROUP BY ALL
),
main AS (
    SELECT tail_num, year, month, op_unique_carrier AS carrier FROM per_carrier
    QUALIFY row_number() OVER (PARTITION BY tail_num, year, month ORDER BY n DESC, op_unique_carrier) = 1
)
SELECT l.tail_num, l.year, l.month, m.carrier, count(*) AS legs, CAST(count(DISTINCT l.fl_date) AS INTEGER) AS days_flown,
       CAST(sum(l.block) AS BIGINT) AS block_minutes
FROM legs l JOIN main m USING (tail_num, year, month)
GROUP BY l.tail_num, l.year, l.month, m.carrier
