-- Flights and cancellations during each state's waves of high case density, and in the 28 days before.
WITH cur AS (
    SELECT * FROM flight_legs QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1
),
high AS (
    SELECT state, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day, max(metrics.caseDensity) AS density
    FROM state_daily WHERE length(date) = 10 AND metrics.caseDensity >= 25 GROUP BY ALL
),
marked AS (
    SELECT *, coalesce(day - lag(day) OVER (PARTITION BY state ORDER BY day) > 14, true) AS begins
    FROM high WHERE day <= (SELECT max(fl_date) FROM flight_legs)
),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY state ORDER BY day) AS wave FROM marked),
waves AS (
    SELECT state, min(day) AS first_day, max(day) AS last_day, max(density) AS peak_density FROM numbered GROUP BY state, wave
)
SELECT w.state, first_day, last_day, peak_density,
       count(*) FILTER (fl_date >= first_day AND cancelled = 0) / (last_day - first_day + 1) AS daily_flights,
       count(*) FILTER (fl_date < first_day AND cancelled = 0) / 28 AS daily_flights_before,
       avg(cancelled) FILTER (fl_date >= first_day AND cancelled IN (0, 1)) AS cancelled_share,
       avg(cancelled) FILTER (fl_date < first_day AND cancelled IN (0, 1)) AS cancelled_share_before
FROM waves w LEFT JOIN cur ON origin_state_abr = w.state AND fl_date BETWEEN first_day - 28 AND last_day
GROUP BY w.state, first_day, last_day, peak_density
