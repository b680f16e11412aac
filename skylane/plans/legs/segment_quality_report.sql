-- Monthly data-quality counts of the traffic segments.
SELECT year, month, count(*) AS rows, count(*) FILTER (WHERE seats = 0) AS zero_seat_rows,
       count(*) FILTER (WHERE seats = 0 AND passengers > 0) AS zero_seat_passenger_rows,
       count(*) FILTER (WHERE seats > 0 AND passengers > seats) AS over_capacity_rows,
       count(*) FILTER (WHERE data_source IS NULL OR data_source NOT IN ('DU', 'DF', 'IU', 'IF')) AS bad_source_rows,
       count(*) - count(DISTINCT segment_id) AS repeated_rows
FROM segment_traffic GROUP BY ALL
