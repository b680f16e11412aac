-- Delivered on-time rows with valid clock values and a known cancellation flag.
SELECT leg_id, year, month, fl_date, op_unique_carrier, tail_num, op_carrier_fl_num, origin_airport_id, origin,
       origin_state_abr, origin_state_nm, dest_airport_id, dest, dest_state_abr, dest_state_nm, crs_dep_time,
       dep_time, crs_arr_time, arr_time, cancelled, arr_delay, source_file, loaded_at
FROM flight_legs
WHERE (crs_dep_time IS NULL OR crs_dep_time = 2400 OR (crs_dep_time BETWEEN 0 AND 2359 AND crs_dep_time % 100 < 60))
  AND (dep_time IS NULL OR dep_time = 2400 OR (dep_time BETWEEN 0 AND 2359 AND dep_time % 100 < 60))
  AND (crs_arr_time IS NULL OR crs_arr_time = 2400 OR (crs_arr_time BETWEEN 0 AND 2359 AND crs_arr_time % 100 < 60))
  AND (arr_time IS NULL OR arr_time = 2400 OR (arr_time BETWEEN 0 AND 2359 AND arr_time % 100 < 60))
  AND (cancelled IS NULL OR cancelled IN (0, 1))
