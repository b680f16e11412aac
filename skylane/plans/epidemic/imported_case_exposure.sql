-- Case density of the states that each state's domestic passengers came from, per month.
WITH seg AS (
    SELECT DISTINCT ON (segment_id) * FROM segment_traffic
),
density AS (
    SELECT state, year(day) AS year, month(day) AS month, avg(d) AS density
    FROM (SELECT state, try_strptime(date, '%Y-%m-%d') AS day, metrics.caseDensity AS d FROM (SELECT DISTINCT * FROM state_daily)
          WHERE length(date) = 10)
    WHERE day IS NOT NULL AND d IS NOT NULL GROUP BY ALL
),
flows AS (
    SELECT dest_state_abr AS state, origin_state_abr AS source, year, month, sum(passengers) AS p
    FROM seg WHERE data_source IN ('DU', 'DF') AND origin_state_abr <> dest_state_abr GROUP BY ALL
),
covered AS (
    SELECT f.*, d.density, row_number() OVER (PARTITION BY f.state, f.year, f.month ORDER BY p * density DESC, source) AS place
    FROM flows f JOIN density d ON d.state = f.source AND d.year = f.year AND d.month = f.month
),
totals AS (SELECT state, year, month, sum(p) AS passengers FROM flows GROUP BY ALL)
SELECT t.state, t.year, t.month, t.passengers, sum(c.p) AS covered_passengers, sum(c.p * c.density) / sum(c.p) AS exposure,
       any_value(own.density) AS own_density, max(c.source) FILTER (place = 1) AS top_source
FROM totals t JOIN covered c USING (state, year, month)
LEFT JOIN density own ON own.state = t.state AND own.year = t.year AND own.month = t.month
GROUP BY ALL HAVING sum(c.p) > 0
