-- Late arrivals followed by late departures of the same aircraft the same day.
WITH cur AS (
    SELECT * FROM flight_legs
    QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1
),
day AS (
    SELECT *, row_number() OVER (PARTITION BY tail_num, fl_date ORDER BY crs_dep_time, leg_id) AS pos
    FROM cur WHERE cancelled = 0 AND tail_num IS NOT NULL
),
pairs AS (
    SELECT n.op_unique_carrier, n.year, n.month, p.arr_delay AS prev_arr, n.dep_delay AS next_dep
    FROM day n JOIN day p ON n.tail_num = p.tail_num AND n.fl_date = p.fl_date AND n.pos = p.pos + 1
)
SELECT op_unique_carrier, year, month, count(*) AS pairs, count(*) FILTER (WHERE prev_arr >= 15) AS late_in,
       count(*) FILTER (WHERE prev_arr >= 15 AND next_dep >= 15) AS propagated,
       count(*) FILTER (WHERE prev_arr >= 15 AND next_dep >= 15)::DOUBLE
           / nullif(count(*) FILTER (WHERE prev_arr >= 15), 0) AS propagation_rate
FROM pairs GROUP BY ALL
