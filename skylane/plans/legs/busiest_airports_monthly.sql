-- The five airports with most operated departures each month, ties kept.
WITH cur AS (
    SELECT * FROM flight_legs
    QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1
),
c AS (SELECT year, month, origin_airport_id, origin, count(*) AS departures FROM cur WHERE cancelled = 0 GROUP BY ALL)
SELECT * FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY departures DESC) AS INTEGER) AS rank FROM c
) WHERE rank <= 5
