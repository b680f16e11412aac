-- Domestic passenger and seat totals per year and carrier, yearly subtotals and a grand total.
WITH seg AS (SELECT DISTINCT ON (segment_id) * FROM segment_traffic WHERE data_source IN ('DU', 'DF'))
SELECT 'carrier' AS level, year, unique_carrier, sum(passengers) AS passengers, sum(seats) AS seats FROM seg GROUP BY year, unique_carrier
UNION ALL
SELECT 'year', year, NULL, sum(passengers), sum(seats) FROM seg GROUP BY year
UNION ALL
SELECT 'all', NULL, NULL, sum(passengers), sum(seats) FROM seg
