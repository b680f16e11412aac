-- Consecutive legs of an aircraft's day where the next leg leaves from elsewhere than the last arrival.
WITH cur AS (
    SELECT * FROM flight_legs
    QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1
),
day AS (
    SELECT *, row_number() OVER (PARTITION BY tail_num, fl_date ORDER BY crs_dep_time, leg_id) AS pos
    FROM cur WHERE cancelled = 0 AND tail_num IS NOT NULL
)
SELECT n.tail_num, n.fl_date, p.leg_id AS prev_leg_id, n.leg_id AS next_leg_id, p.dest AS arrived_at,
       n.origin AS departs_from
FROM day n JOIN day p ON n.tail_num = p.tail_num AND n.fl_date = p.fl_date AND n.pos = p.pos + 1
WHERE n.origin <> p.dest
