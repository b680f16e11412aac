-- Monthly domestic and international passengers and the international share.
WITH seg AS (SELECT DISTINCT ON (segment_id) * FROM segment_traffic),
m AS (
    SELECT year, month,
           coalesce(sum(passengers) FILTER (WHERE data_source IN ('DU', 'DF')), 0) AS domestic_passengers,
           coalesce(sum(passengers) FILTER (WHERE data_source IN ('IU', 'IF')), 0) AS international_passengers
    FROM seg WHERE data_source IN ('DU', 'DF', 'IU', 'IF') GROUP BY ALL
)
SELECT *, international_passengers / nullif(domestic_passengers + international_passengers, 0) AS international_share FROM m
