-- Per flight month: late-delivered rows, restated legs and the longest delivery lag.
WITH legs AS (
    SELECT *, CAST(timezone('UTC', loaded_at) AS DATE) AS load_day FROM flight_legs
),
m AS (
    SELECT year, month, count(*) AS total_rows,
           count(*) FILTER (WHERE load_day - last_day(make_date(year, month, 1)) > 45) AS late_rows,
           CAST(max(load_day - fl_date) AS INTEGER) AS max_lag_days
    FROM legs GROUP BY ALL
),
r AS (
    SELECT year, month, count(*) AS restated_legs FROM (
        SELECT year, month, leg_id FROM legs GROUP BY ALL HAVING count(DISTINCT loaded_at) >= 2
    ) GROUP BY ALL
)
SELECT m.year, m.month, m.total_rows, m.late_rows, coalesce(r.restated_legs, 0) AS restated_legs, m.max_lag_days
FROM m LEFT JOIN r USING (year, month)
