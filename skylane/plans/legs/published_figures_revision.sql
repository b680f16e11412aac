-- Monthly flight figures from the records there 45 days after the month, and from all records.
WITH legs AS (
    SELECT *, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) <= last_day(make_date(year, month, 1)) + 45 AS in_time FROM flight_legs
),
used AS (
    SELECT * FROM (SELECT *, 'current' AS which FROM legs UNION ALL SELECT *, 'first' FROM legs WHERE in_time)
    QUALIFY row_number() OVER (PARTITION BY which, leg_id ORDER BY loaded_at DESC) = 1
)
SELECT m.op_unique_carrier, m.year, m.month,
       count(*) FILTER (which = 'first' AND cancelled = 0) AS first_flights,
       count(*) FILTER (which = 'current' AND cancelled = 0) AS current_flights,
       count(*) FILTER (which = 'first' AND cancelled = 1) AS first_cancelled,
       count(*) FILTER (which = 'current' AND cancelled = 1) AS current_cancelled,
       avg(arr_delay) FILTER (which = 'first' AND cancelled = 0) AS first_mean_arr_delay,
       avg(arr_delay) FILTER (which = 'current' AND cancelled = 0) AS current_mean_arr_delay
FROM (SELECT DISTINCT op_unique_carrier, year, month FROM flight_legs) m
LEFT JOIN used u ON u.op_unique_carrier = m.op_unique_carrier AND u.year = m.year AND u.month = m.month
GROUP BY ALL
