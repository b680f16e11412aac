-- Year-over-year change of each carrier's monthly domestic passengers.
WITH seg AS (SELECT DISTINCT ON (segment_id) * FROM segment_traffic WHERE data_source IN ('DU', 'DF')),
m AS (SELECT unique_carrier, year, month, sum(passengers) AS passengers FROM seg GROUP BY ALL)
SELECT m.unique_carrier, m.year, m.month, m.passengers, p.passengers AS prev_year_passengers,
       m.passengers / nullif(p.passengers, 0) - 1 AS change
FROM m LEFT JOIN m p ON p.unique_carrier = m.unique_carrier AND p.month = m.month AND p.year = m.year - 1
