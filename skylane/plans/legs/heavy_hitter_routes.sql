-- Airport pairs with at least half a percent of a year's operated legs.
WITH cur AS (
    SELECT * FROM flight_legs
    QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1
),
c AS (SELECT year, origin, dest, count(*) AS n FROM cur WHERE cancelled = 0 GROUP BY ALL)
SELECT year, origin, dest, CAST(n AS DOUBLE) AS flights FROM c
WHERE n >= 0.005 * (SELECT sum(n) FROM c c2 WHERE c2.year = c.year)
