-- Herfindahl index of departures over airports per carrier and year, and the busiest station.
WITH cur AS (
    SELECT * FROM flight_legs
    QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1
),
c AS (SELECT op_unique_carrier, year, origin, count(*) AS n FROM cur WHERE cancelled = 0 GROUP BY ALL),
t AS (SELECT op_unique_carrier, year, sum(n) AS total FROM c GROUP BY ALL),
top AS (
    SELECT op_unique_carrier, year, origin, n FROM c
    QUALIFY row_number() OVER (PARTITION BY op_unique_carrier, year ORDER BY n DESC, origin) = 1
)
SELECT t.op_unique_carrier, t.year, CAST(t.total AS BIGINT) AS departures,
       (SELECT sum((c.n::DOUBLE / t.total) ^ 2) FROM c WHERE c.op_unique_carrier = t.op_unique_carrier AND c.year = t.year) AS hhi,
       top.origin AS top_airport, top.n::DOUBLE / t.total AS top_share
FROM t JOIN top USING (op_unique_carrier, year)
