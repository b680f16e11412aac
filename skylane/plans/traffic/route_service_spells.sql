-- Longest runs of consecutive months in which a carrier served an airport pair with passenger flights.
WITH seg AS (SELECT DISTINCT ON (segment_id) * FROM segment_traffic),
served AS (
    SELECT unique_carrier, origin_airport_id, dest_airport_id, year * 12 + month AS m, make_date(year, month, 1) AS start,
           sum(departures_performed) AS departures, sum(passengers) AS passengers
    FROM seg WHERE class = 'F' GROUP BY ALL HAVING sum(departures_performed) > 0
),
placed AS (
    SELECT *, m - row_number() OVER (PARTITION BY unique_carrier, origin_airport_id, dest_airport_id ORDER BY m) AS spell FROM served
),
spells AS (
    SELECT unique_carrier, origin_airport_id, dest_airport_id, min(start) AS first_month, max(start) AS last_month,
           min(m) AS first_m, max(m) AS last_m, CAST(count(*) AS INT) AS months,
           sum(departures) AS departures, sum(passengers) AS passengers
    FROM placed GROUP BY unique_carrier, origin_airport_id, dest_airport_id, spell
)
SELECT unique_carrier, origin_airport_id, dest_airport_id, first_month, last_month, months, departures, passengers,
       CAST(first_m - 1 - lag(last_m) OVER (PARTITION BY unique_carrier, origin_airport_id, dest_airport_id ORDER BY first_m) AS INT)
           AS months_idle,
       last_m < (SELECT max(year * 12 + month) FROM segment_traffic) AS ended
FROM spells
