-- Per state flown in 2020-2021: flight months without feed data.
WITH feed AS (
    SELECT state, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(date AS DATE) END AS day,
           actuals.cases AS cases, actuals.deaths AS deaths, actuals.newCases AS new_cases,
           metrics.caseDensity AS case_density, metrics.vaccinationsCompletedRatio AS completed_ratio
    FROM (SELECT DISTINCT * FROM state_daily)
),
fd AS (SELECT * FROM feed WHERE day IS NOT NULL),
flown AS (
    SELECT DISTINCT state, year, month FROM (
        SELECT origin_state_abr AS state, year, month FROM flight_legs WHERE year IN (2020, 2021)
        UNION ALL
        SELECT dest_state_abr, year, month FROM flight_legs WHERE year IN (2020, 2021)
    ) WHERE state IS NOT NULL
),
fed AS (SELECT DISTINCT state, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month FROM fd)
SELECT f.state, CAST(count(*) AS INTEGER) AS flight_months, CAST(count(e.state) AS INTEGER) AS covered_months,
       CAST(count(*) - count(e.state) AS INTEGER) AS missing_months,
       min(make_date(f.year, f.month, 1)) FILTER (WHERE e.state IS NULL) AS first_missing
FROM flown f LEFT JOIN fed e USING (state, year, month)
GROUP BY f.state
