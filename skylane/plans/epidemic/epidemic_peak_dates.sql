-- The day each state's seven-day mean of new cases peaked, ties to the earliest day.
WITH feed AS (
    SELECT state, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(date AS DATE) END AS day,
           actuals.cases AS cases, actuals.deaths AS deaths, actuals.newCases AS new_cases,
           metrics.caseDensity AS case_density, metrics.vaccinationsCompletedRatio AS completed_ratio
    FROM (SELECT DISTINCT * FROM state_daily)
),
fd AS (SELECT * FROM feed WHERE day IS NOT NULL),
daily AS (SELECT state, day, CAST(sum(new_cases) AS BIGINT) AS new_cases FROM fd GROUP BY ALL),
rolled AS (
    SELECT state, day, new_cases,
           CAST(count(new_cases) OVER w AS INTEGER) AS window_days, avg(new_cases) OVER w AS avg_7d
    FROM daily
    WINDOW w AS (PARTITION BY state ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
)
SELECT state, day AS peak_day, avg_7d AS peak_avg_7d FROM rolled WHERE avg_7d IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state ORDER BY avg_7d DESC, day) = 1
