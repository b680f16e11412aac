-- Each carrier's share of domestic passengers departing each state per month.
WITH seg AS (SELECT DISTINCT ON (segment_id) * FROM segment_traffic WHERE data_source IN ('DU', 'DF')),
m AS (
    SELECT origin_state_abr, year, month, unique_carrier, sum(passengers) AS passengers FROM seg
    WHERE origin_state_abr IS NOT NULL GROUP BY ALL
)
SELECT *, sum(passengers) OVER (PARTITION BY origin_state_abr, year, month) AS state_passengers,
       passengers / nullif(sum(passengers) OVER (PARTITION BY origin_state_abr, year, month), 0) AS share
FROM m
