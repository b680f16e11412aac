-- Per state: first and last feed day, days present and missing, longest gap.
WITH feed AS (
    SELECT state, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(date AS DATE) END AS day,
           actuals.cases AS cases, actuals.deaths AS deaths, actuals.newCases AS new_cases,
           metrics.caseDensity AS case_density, metrics.vaccinationsCompletedRatio AS completed_ratio
    FROM (SELECT DISTINCT * FROM state_daily)
),
fd AS (SELECT * FROM feed WHERE day IS NOT NULL),
d AS (SELECT DISTINCT state, day FROM fd),
g AS (SELECT state, day, day - lag(day) OVER (PARTITION BY state ORDER BY day) - 1 AS gap FROM d)
SELECT state, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days_present,
       CAST((max(day) - min(day) + 1) - count(*) AS INTEGER) AS days_missing,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days
FROM g GROUP BY state
