-- Each carrier's change in passengers since the same month of 2019, by flights, aircraft size and filling.
WITH seg AS (SELECT DISTINCT ON (segment_id) * FROM segment_traffic),
m AS (
    SELECT unique_carrier, make_date(year, month, 1) AS m, sum(departures_performed) AS d, sum(seats) AS s, sum(passengers) AS p
    FROM seg WHERE class = 'F' AND data_source IN ('DU', 'DF') GROUP BY ALL
),
months AS (
    SELECT unnest(generate_series(DATE '2020-01-01', max(make_date(year, month, 1)), INTERVAL 1 MONTH))::DATE AS m FROM segment_traffic
),
grid AS (
    SELECT c.unique_carrier, months.m, coalesce(n.d, 0) AS d, coalesce(n.s, 0) AS s, coalesce(n.p, 0) AS p,
           coalesce(o.d, 0) AS d0, coalesce(o.s, 0) AS s0, coalesce(o.p, 0) AS p0
    FROM (SELECT DISTINCT unique_carrier FROM m) c CROSS JOIN months
    LEFT JOIN m n ON n.unique_carrier = c.unique_carrier AND n.m = months.m
    LEFT JOIN m o ON o.unique_carrier = c.unique_carrier AND year(o.m) = 2019 AND month(o.m) = month(months.m)
),
rated AS (
    SELECT *, CASE WHEN least(d, s, p, d0, s0, p0) > 0 THEN CASE WHEN p = p0 THEN p ELSE (p - p0) / ln(p / p0) END END AS l
    FROM grid WHERE p > 0 OR p0 > 0
)
SELECT unique_carrier, CAST(year(m) AS INT) AS year, CAST(month(m) AS INT) AS month, p AS passengers, p0 AS passengers_2019,
       CASE WHEN l IS NULL THEN p - p0 ELSE round(l * ln(d / d0), 2) END AS by_flights,
       CASE WHEN l IS NULL THEN 0 ELSE round(l * ln((s / d) / (s0 / d0)), 2) END AS by_aircraft_size,
       CASE WHEN l IS NULL THEN 0 ELSE round(l * ln((p / s) / (p0 / s0)), 2) END AS by_filling
FROM rated
