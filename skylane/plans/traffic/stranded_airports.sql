-- Airports served in a month of 2019 but not in the same month later, with the nearest served one.
WITH seg AS (SELECT DISTINCT ON (segment_id) * FROM segment_traffic),
served AS (
    SELECT origin_airport_id AS id, make_date(year, month, 1) AS m, sum(passengers) AS passengers
    FROM seg WHERE class = 'F' GROUP BY ALL HAVING sum(departures_performed) > 0
),
months AS (
    SELECT unnest(generate_series(DATE '2020-01-01', max(make_date(year, month, 1)), INTERVAL 1 MONTH))::DATE AS m FROM segment_traffic
),
stranded AS (
    SELECT s.id, months.m, s.passengers FROM served s JOIN months ON year(s.m) = 2019 AND month(s.m) = month(months.m)
    WHERE NOT EXISTS (FROM served n WHERE n.id = s.id AND n.m = months.m)
),
pairs AS (
    SELECT t.id, t.m, n.id AS near,
           2 * 3958.8 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS miles
    FROM stranded t JOIN served n ON n.m = t.m JOIN airports a ON a.airport_id = t.id
    JOIN airports b ON b.airport_id = n.id AND b.country = a.country
),
nearest AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY id, m ORDER BY miles, near) = 1)
SELECT t.id AS airport_id, CAST(year(t.m) AS INT) AS year, CAST(month(t.m) AS INT) AS month, t.passengers AS passengers_2019,
       near AS nearest_airport_id, miles
FROM stranded t LEFT JOIN nearest USING (id, m)
