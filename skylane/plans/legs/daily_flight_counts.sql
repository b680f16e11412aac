-- National daily scheduled, cancelled, operated and delayed legs.
WITH cur AS (
    SELECT * FROM flight_legs
    QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1
)
SELECT fl_date, count(*) AS scheduled, count(*) FILTER (WHERE cancelled = 1) AS cancelled,
       count(*) FILTER (WHERE cancelled = 0) AS operated,
       count(*) FILTER (WHERE cancelled = 0 AND arr_delay >= 15) AS delayed
FROM cur GROUP BY fl_date
