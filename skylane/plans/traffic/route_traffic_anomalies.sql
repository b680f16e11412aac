-- Route-months of 2020 to June 2022 with passengers at least three baseline deviations from the 2018-2019 mean.
WITH seg AS (SELECT DISTINCT ON (segment_id) * FROM segment_traffic WHERE data_source IN ('DU', 'DF')),
m AS (
    SELECT origin_state_abr, dest_state_abr, year, month, sum(passengers) AS passengers FROM seg
    WHERE origin_state_abr IS NOT NULL AND dest_state_abr IS NOT NULL GROUP BY ALL
),
routes AS (SELECT DISTINCT origin_state_abr, dest_state_abr FROM m),
cal AS (
    SELECT r.origin_state_abr, r.dest_state_abr, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
    FROM routes r, generate_series(DATE '2018-01-01', DATE '2022-06-01', INTERVAL 1 MONTH) g(d)
),
grid AS (
    SELECT c.*, coalesce(m.passengers, 0) AS passengers FROM cal c
    LEFT JOIN m USING (origin_state_abr, dest_state_abr, year, month)
),
b AS (
    SELECT origin_state_abr, dest_state_abr, avg(passengers) AS baseline_mean, stddev_samp(passengers) AS baseline_sd
    FROM grid WHERE year <= 2019 GROUP BY ALL
)
SELECT g.origin_state_abr, g.dest_state_abr, g.year, g.month, g.passengers, b.baseline_mean, b.baseline_sd,
       (g.passengers - b.baseline_mean) / b.baseline_sd AS z
FROM grid g JOIN b USING (origin_state_abr, dest_state_abr)
WHERE g.year >= 2020 AND b.baseline_sd > 0 AND abs((g.passengers - b.baseline_mean) / b.baseline_sd) >= 3
