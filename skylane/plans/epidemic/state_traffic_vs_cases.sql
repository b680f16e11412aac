-- Per state and month of 2020-2021: domestic departing passengers against 2019, and new cases.
WITH seg AS (SELECT DISTINCT ON (segment_id) * FROM segment_traffic WHERE data_source IN ('DU', 'DF')),
m AS (
    SELECT origin_state_abr AS state, year, month, sum(passengers) AS passengers FROM seg
    WHERE origin_state_abr IS NOT NULL GROUP BY ALL
),
feed AS (
    SELECT state, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(date AS DATE) END AS day,
           actuals.newCases AS new_cases
    FROM (SELECT DISTINCT * FROM state_daily)
),
c AS (
    SELECT state, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, CAST(sum(new_cases) AS BIGINT) AS new_cases
    FROM feed WHERE day IS NOT NULL GROUP BY ALL
),
stv AS (
    SELECT m.state, m.year, m.month, m.passengers, b.passengers AS passengers_2019,
           m.passengers / nullif(b.passengers, 0) AS recovery, c.new_cases
    FROM m LEFT JOIN m b ON b.state = m.state AND b.month = m.month AND b.year = 2019
    LEFT JOIN c ON c.state = m.state AND c.year = m.year AND c.month = m.month
    WHERE m.year IN (2020, 2021)
)
SELECT * FROM stv
