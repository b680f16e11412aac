-- Each aircraft's day of operated legs: count, first origin, last destination, return home.
WITH cur AS (
    SELECT * FROM flight_legs
    QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1
),
day AS (
    SELECT *, row_number() OVER (PARTITION BY tail_num, fl_date ORDER BY crs_dep_time, leg_id) AS pos
    FROM cur WHERE cancelled = 0 AND tail_num IS NOT NULL
)
SELECT tail_num, fl_date, CAST(count(*) AS INTEGER) AS legs,
       arg_min(origin, pos) AS first_origin, arg_max(dest, pos) AS last_dest,
       arg_min(crs_dep_time, pos) AS first_crs_dep_time,
       arg_max(dest, pos) = arg_min(origin, pos) AS returns_home
FROM day GROUP BY tail_num, fl_date
