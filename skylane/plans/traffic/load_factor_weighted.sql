-- Seat-weighted load factor per carrier and month of domestic scheduled passenger service.
WITH seg AS (SELECT DISTINCT ON (segment_id) * FROM segment_traffic WHERE data_source IN ('DU', 'DF'))
SELECT unique_carrier, year, month, sum(passengers) AS passengers, sum(seats) AS seats,
       sum(passengers) / nullif(sum(seats), 0) AS load_factor,
       avg(CASE WHEN seats > 0 THEN passengers / seats END) AS mean_of_ratios
FROM seg WHERE class = 'F' GROUP BY ALL
