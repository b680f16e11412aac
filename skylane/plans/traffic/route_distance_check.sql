-- Segments whose reported distance disagrees with the haversine distance between their airports.
WITH seg AS (SELECT DISTINCT ON (segment_id) * FROM segment_traffic),
g AS (
    SELECT s.segment_id, s.origin, s.dest, s.distance,
           2 * 3958.8 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))
               AS great_circle_miles
    FROM seg s JOIN airports a ON a.airport_id = s.origin_airport_id JOIN airports b ON b.airport_id = s.dest_airport_id
)
SELECT * FROM g WHERE abs(distance - great_circle_miles) > 0.25 * great_circle_miles + 50
