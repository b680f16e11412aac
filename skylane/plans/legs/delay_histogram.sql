-- Arrival delays of operated legs per carrier and year in minute bands.
WITH cur AS (
    SELECT * FROM flight_legs
    QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1
),
banded AS (
    SELECT op_unique_carrier, year,
           CASE WHEN arr_delay < 0 THEN 'early' WHEN arr_delay < 15 THEN '0-14' WHEN arr_delay < 60 THEN '15-59'
                WHEN arr_delay < 180 THEN '60-179' ELSE '180+' END AS band
    FROM cur WHERE cancelled = 0 AND arr_delay IS NOT NULL
)
SELECT op_unique_carrier, year, band, count(*) AS legs,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY op_unique_carrier, year) AS share
FROM banded GROUP BY op_unique_carrier, year, band
