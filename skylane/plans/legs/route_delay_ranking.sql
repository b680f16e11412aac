-- The ten worst airport pairs by mean arrival delay each year, among routes with at least 30 legs.
WITH cur AS (
    SELECT * FROM flight_legs
    QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1
),
r AS (
    SELECT year, origin, dest, count(*) AS legs, avg(arr_delay) AS mean_arr_delay
    FROM cur WHERE cancelled = 0 AND arr_delay IS NOT NULL GROUP BY ALL HAVING count(*) >= 30
)
SELECT * FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY mean_arr_delay DESC) AS INTEGER) AS rank FROM r
) WHERE rank <= 10
