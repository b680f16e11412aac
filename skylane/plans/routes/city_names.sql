-- Every origin or destination 'City, ST' value, its city part and the number of legs naming it.
WITH named AS (
    SELECT origin_city_name AS city_name FROM flight_legs
    UNION ALL
    SELECT dest_city_name FROM flight_legs
)
SELECT city_name, split_part(city_name, ',', 1) AS city, count(*) AS flights
FROM named
WHERE city_name IS NOT NULL
GROUP BY city_name
