-- Monthly cases and deaths per state from month-end running totals.
WITH feed AS (
    SELECT state, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(date AS DATE) END AS day,
           actuals.cases AS cases, actuals.deaths AS deaths, actuals.newCases AS new_cases,
           metrics.caseDensity AS case_density, metrics.vaccinationsCompletedRatio AS completed_ratio
    FROM (SELECT DISTINCT * FROM state_daily)
),
fd AS (SELECT * FROM feed WHERE day IS NOT NULL),
pd AS (SELECT state, day, CAST(max(cases) AS BIGINT) AS cases, CAST(max(deaths) AS BIGINT) AS deaths FROM fd GROUP BY ALL),
me AS (
    SELECT state, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, day AS last_day,
           cases AS cases_end, deaths AS deaths_end
    FROM pd QUALIFY row_number() OVER (PARTITION BY state, year(day), month(day) ORDER BY day DESC) = 1
)
SELECT m.*, m.cases_end - p.cases_end AS month_cases, m.deaths_end - p.deaths_end AS month_deaths
FROM me m LEFT JOIN me p ON p.state = m.state
    AND make_date(p.year, p.month, 1) = make_date(m.year, m.month, 1) - INTERVAL 1 MONTH
