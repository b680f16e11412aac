-- Clock-derived departure and arrival delay of every distinct (leg_id, loaded_at) record.
WITH legs AS (
    SELECT DISTINCT leg_id, loaded_at, dep_time, crs_dep_time, arr_time, crs_arr_time FROM flight_legs
),
m AS (
    SELECT leg_id, loaded_at,
           CASE WHEN dep_time = 2400 OR (dep_time BETWEEN 0 AND 2359 AND dep_time % 100 < 60)
                THEN ((dep_time // 100) * 60 + dep_time % 100) % 1440 END AS a_dep,
           CASE WHEN crs_dep_time = 2400 OR (crs_dep_time BETWEEN 0 AND 2359 AND crs_dep_time % 100 < 60)
                THEN ((crs_dep_time // 100) * 60 + crs_dep_time % 100) % 1440 END AS s_dep,
           CASE WHEN arr_time = 2400 OR (arr_time BETWEEN 0 AND 2359 AND arr_time % 100 < 60)
                THEN ((arr_time // 100) * 60 + arr_time % 100) % 1440 END AS a_arr,
           CASE WHEN crs_arr_time = 2400 OR (crs_arr_time BETWEEN 0 AND 2359 AND crs_arr_time % 100 < 60)
                THEN ((crs_arr_time // 100) * 60 + crs_arr_time % 100) % 1440 END AS s_arr
    FROM legs
)
SELECT leg_id, loaded_at,
       CAST(CASE WHEN a_dep >= 1200 AND s_dep < 60 THEN a_dep - s_dep - 1440
                 WHEN a_dep < 60 AND s_dep >= 1200 THEN a_dep - s_dep + 1440
                 ELSE a_dep - s_dep END AS DOUBLE) AS dep_clock_delay,
       CAST(CASE WHEN a_arr >= 1200 AND s_arr < 60 THEN a_arr - s_arr - 1440
                 WHEN a_arr < 60 AND s_arr >= 1200 THEN a_arr - s_arr + 1440
                 ELSE a_arr - s_arr END AS DOUBLE) AS arr_clock_delay
FROM m
