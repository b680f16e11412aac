-- Same-carrier connections of 30 to 180 scheduled minutes at each airport, and how many broke.
WITH cur AS (
    SELECT * FROM flight_legs
    QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1
),
legs AS (
    SELECT *, crs_dep_time // 100 * 60 + crs_dep_time % 100 AS dep, crs_arr_time // 100 * 60 + crs_arr_time % 100 AS arr
    FROM cur
    WHERE (crs_dep_time = 2400 OR (crs_dep_time BETWEEN 0 AND 2359 AND crs_dep_time % 100 < 60))
      AND (crs_arr_time = 2400 OR (crs_arr_time BETWEEN 0 AND 2359 AND crs_arr_time % 100 < 60))
),
pairs AS (
    SELECT i.op_unique_carrier, i.dest_airport_id AS airport_id, i.fl_date,
           coalesce(i.cancelled = 1, false) OR coalesce(o.cancelled = 1, false) AS cancelled,
           o.dep - i.arr + o.dep_delay - i.arr_delay < 30 AS late
    FROM legs i JOIN legs o
      ON i.op_unique_carrier = o.op_unique_carrier AND i.fl_date = o.fl_date AND i.dest_airport_id = o.origin_airport_id
    WHERE i.origin_airport_id <> o.dest_airport_id AND i.arr >= i.dep AND o.dep - i.arr BETWEEN 30 AND 180
      AND (i.tail_num IS NULL OR o.tail_num IS NULL OR i.tail_num <> o.tail_num)
)
SELECT op_unique_carrier, airport_id, CAST(year(fl_date) AS INT) AS year, CAST(month(fl_date) AS INT) AS month,
       count(*) AS connections, count(*) FILTER (cancelled) AS cancelled, count(*) FILTER (NOT cancelled AND late) AS missed,
       count(*) FILTER (cancelled OR late) / count(*) AS broken_share
FROM pairs WHERE cancelled OR late IS NOT NULL
GROUP BY ALL
