-- Feed days whose new cases disagree with the change in cumulative cases from the previous day.
WITH feed AS (
    SELECT state, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(date AS DATE) END AS day,
           actuals.cases AS cases, actuals.deaths AS deaths, actuals.newCases AS new_cases,
           metrics.caseDensity AS case_density, metrics.vaccinationsCompletedRatio AS completed_ratio
    FROM (SELECT DISTINCT * FROM state_daily)
),
fd AS (SELECT * FROM feed WHERE day IS NOT NULL)
SELECT r.state, r.day, r.new_cases, CAST(r.cases AS BIGINT) - CAST(p.cases AS BIGINT) AS case_change
FROM fd r JOIN fd p ON p.state = r.state AND p.day = r.day - 1
WHERE r.cases IS NULL OR p.cases IS NULL OR r.new_cases IS NULL OR CAST(r.cases AS BIGINT) - CAST(p.cases AS BIGINT) <> r.new_cases
