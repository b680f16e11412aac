-- Scheduled, cancelled and operated legs and the on-time share per carrier and month.
WITH cur AS (
    SELECT * FROM flight_legs
    QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1
)
SELECT op_unique_carrier, year, month, count(*) AS scheduled,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled,
       count(*) FILTER (WHERE cancelled = 0) AS operated,
       count(*) FILTER (WHERE cancelled = 0 AND arr_delay < 15) AS on_time,
       count(*) FILTER (WHERE cancelled = 0 AND arr_delay < 15)::DOUBLE
           / nullif(count(*) FILTER (WHERE cancelled = 0 AND arr_delay IS NOT NULL), 0) AS on_time_rate,
       count(*) FILTER (WHERE cancelled = 1)::DOUBLE / count(*) AS cancel_rate
FROM cur GROUP BY ALL
