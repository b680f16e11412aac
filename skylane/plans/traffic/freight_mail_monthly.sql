-- Monthly freight and mail per carrier, split into freighter and belly cargo.
WITH seg AS (SELECT DISTINCT ON (segment_id) * FROM segment_traffic)
SELECT unique_carrier, year, month, sum(freight) AS freight, sum(mail) AS mail,
       coalesce(sum(freight) FILTER (WHERE class = 'G'), 0) AS freighter_freight,
       sum(freight) - coalesce(sum(freight) FILTER (WHERE class = 'G'), 0) AS belly_freight
FROM seg GROUP BY ALL
