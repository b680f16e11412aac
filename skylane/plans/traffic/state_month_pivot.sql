-- Domestic departing passengers per origin state and year, one column per month.
WITH seg AS (SELECT DISTINCT ON (segment_id) * FROM segment_traffic WHERE data_source IN ('DU', 'DF'))
SELECT origin_state_abr, year,
       sum(passengers) FILTER (WHERE month = 1) AS m01,
       sum(passengers) FILTER (WHERE month = 2) AS m02,
       sum(passengers) FILTER (WHERE month = 3) AS m03,
       sum(passengers) FILTER (WHERE month = 4) AS m04,
       sum(passengers) FILTER (WHERE month = 5) AS m05,
       sum(passengers) FILTER (WHERE month = 6) AS m06,
       sum(passengers) FILTER (WHERE month = 7) AS m07,
       sum(passengers) FILTER (WHERE month = 8) AS m08,
       sum(passengers) FILTER (WHERE month = 9) AS m09,
       sum(passengers) FILTER (WHERE month = 10) AS m10,
       sum(passengers) FILTER (WHERE month = 11) AS m11,
       sum(passengers) FILTER (WHERE month = 12) AS m12
FROM seg WHERE origin_state_abr IS NOT NULL GROUP BY ALL
