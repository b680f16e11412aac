-- Each operated 2020-2021 flight with its origin state's latest feed reading on or before the flight day.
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
legs AS (SELECT leg_id, fl_date, origin_state_abr FROM cur WHERE cancelled = 0 AND year IN (2020, 2021)),
best AS (
    SELECT state, day, cases, case_density FROM fd
    QUALIFY row_number() OVER (PARTITION BY state, day ORDER BY cases DESC NULLS LAST, case_density DESC NULLS LAST) = 1
)
SELECT l.leg_id, l.fl_date, l.origin_state_abr, b.day AS feed_day, b.case_density, b.cases
FROM legs l ASOF LEFT JOIN best b ON b.state = l.origin_state_abr AND b.day <= l.fl_date
