-- Operated legs against reported departures per carrier, airport pair and month, where they differ.
WITH cur AS (
    SELECT * FROM flight_legs QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1
),
f AS (
    SELECT op_unique_carrier AS carrier, origin_airport_id, dest_airport_id, year, month, count(*) AS flights
    FROM cur WHERE cancelled = 0 GROUP BY ALL
),
seg AS (SELECT DISTINCT ON (segment_id) * FROM segment_traffic),
d AS (
    SELECT unique_carrier AS carrier, origin_airport_id, dest_airport_id, year, month, sum(departures_performed) AS departures
    FROM seg WHERE class = 'F' AND data_source IN ('DU', 'DF') GROUP BY ALL
)
SELECT coalesce(f.carrier, d.carrier) AS carrier, coalesce(f.origin_airport_id, d.origin_airport_id) AS origin_airport_id,
       coalesce(f.dest_airport_id, d.dest_airport_id) AS dest_airport_id, coalesce(f.year, d.year) AS year,
       coalesce(f.month, d.month) AS month, CAST(coalesce(f.flights, 0) AS BIGINT) AS flights,
       coalesce(d.departures, 0) AS departures, coalesce(f.flights, 0) - coalesce(d.departures, 0) AS difference
FROM f FULL OUTER JOIN d ON f.carrier = d.carrier AND f.origin_airport_id = d.origin_airport_id
    AND f.dest_airport_id = d.dest_airport_id AND f.year = d.year AND f.month = d.month
WHERE coalesce(f.flights, 0) <> coalesce(d.departures, 0)
