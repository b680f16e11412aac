-- Per origin state and month of 2020-2021: mean departure delay beside mean case density.
WITH feed AS (
    SELECT state, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(date AS DATE) END AS day,
           actuals.cases AS cases, actuals.deaths AS deaths, actuals.newCases AS new_cases,
           metrics.caseDensity AS case_density, metrics.vaccinationsCompletedRatio AS completed_ratio
    FROM (SELECT DISTINCT * FROM state_daily)
),
fd AS (SELECT * FROM feed WHERE day IS NOT NULL),
cur AS (
    SELECT * FROM flight_legs QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1
),
d AS (
    SELECT origin_state_abr AS state, year, month, count(*) AS legs, avg(dep_delay) AS mean_dep_delay
    FROM cur WHERE cancelled = 0 AND year IN (2020, 2021) GROUP BY ALL
),
k AS (
    SELECT state, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, avg(case_density) AS mean_case_density
    FROM fd GROUP BY ALL
)
SELECT d.*, k.mean_case_density FROM d LEFT JOIN k USING (state, year, month)
