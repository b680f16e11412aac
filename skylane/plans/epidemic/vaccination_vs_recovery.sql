-- Per state: vaccination-completed ratio at mid-2021 beside June 2021 against June 2019 passengers.
WITH feed AS (
    SELECT state, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(date AS DATE) END AS day,
           actuals.cases AS cases, actuals.deaths AS deaths, actuals.newCases AS new_cases,
           metrics.caseDensity AS case_density, metrics.vaccinationsCompletedRatio AS completed_ratio
    FROM (SELECT DISTINCT * FROM state_daily)
),
fd AS (SELECT * FROM feed WHERE day IS NOT NULL),
r AS (
    SELECT state, completed_ratio FROM fd WHERE day <= DATE '2021-06-30' AND completed_ratio IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY day DESC, completed_ratio DESC) = 1
),
seg AS (SELECT DISTINCT ON (segment_id) * FROM segment_traffic WHERE data_source IN ('DU', 'DF') AND origin_state_abr IS NOT NULL),
j AS (
    SELECT origin_state_abr AS state, sum(passengers) FILTER (WHERE year = 2019 AND month = 6) AS june_2019,
           sum(passengers) FILTER (WHERE year = 2021 AND month = 6) AS june_2021
    FROM seg GROUP BY ALL
),
s AS (SELECT state FROM fd UNION SELECT origin_state_abr FROM seg)
SELECT s.state, r.completed_ratio, j.june_2019, j.june_2021, j.june_2021 / nullif(j.june_2019, 0) AS recovery
FROM s LEFT JOIN r USING (state) LEFT JOIN j USING (state)
