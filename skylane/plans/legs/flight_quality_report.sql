-- Monthly data-quality counts of the delivered on-time records.
WITH f AS (
    SELECT *,
           (crs_dep_time IS NOT NULL AND NOT (crs_dep_time = 2400 OR (crs_dep_time BETWEEN 0 AND 2359 AND crs_dep_time % 100 < 60)))
        OR (dep_time IS NOT NULL AND NOT (dep_time = 2400 OR (dep_time BETWEEN 0 AND 2359 AND dep_time % 100 < 60)))
        OR (crs_arr_time IS NOT NULL AND NOT (crs_arr_time = 2400 OR (crs_arr_time BETWEEN 0 AND 2359 AND crs_arr_time % 100 < 60)))
        OR (arr_time IS NOT NULL AND NOT (arr_time = 2400 OR (arr_time BETWEEN 0 AND 2359 AND arr_time % 100 < 60))) AS invalid,
           crs_dep_time IS NULL OR dep_time IS NULL OR crs_arr_time IS NULL OR arr_time IS NULL AS missing,
           cancelled = 0 AND arr_delay IS NOT NULL AND (
               (arr_delay >= 15 AND (carrier_delay IS NULL OR weather_delay IS NULL OR nas_delay IS NULL
                                     OR security_delay IS NULL OR late_aircraft_delay IS NULL))
            OR (arr_delay < 15 AND (carrier_delay IS NOT NULL OR weather_delay IS NOT NULL OR nas_delay IS NOT NULL
                                    OR security_delay IS NOT NULL OR late_aircraft_delay IS NOT NULL))
            OR (carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay <> arr_delay)
           ) AS mismatch
    FROM flight_legs
)
SELECT year, month, count(*) AS rows, count(*) FILTER (WHERE invalid) AS invalid_clock_rows,
       count(*) FILTER (WHERE cancelled = 0 AND missing) AS missing_time_rows,
       count(*) FILTER (WHERE cancelled IS NULL) AS null_cancelled_rows,
       count(*) - count(DISTINCT (leg_id, loaded_at)) AS repeated_rows,
       count(*) FILTER (WHERE mismatch) AS cause_mismatch_rows
FROM f GROUP BY ALL
