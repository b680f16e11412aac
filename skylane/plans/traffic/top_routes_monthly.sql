-- The ten busiest airport-to-airport routes by passengers each month, ties kept.
WITH seg AS (SELECT DISTINCT ON (segment_id) * FROM segment_traffic),
m AS (SELECT year, month, origin, dest, sum(passengers) AS passengers FROM seg GROUP BY ALL)
SELECT * FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY passengers DESC NULLS LAST) AS INTEGER) AS rank FROM m
) WHERE rank <= 10
