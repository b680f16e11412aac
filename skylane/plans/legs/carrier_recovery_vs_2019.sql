-- Operated legs per carrier and month of 2020-2022 against the same month of 2019.
WITH cur AS (
    SELECT * FROM flight_legs
    QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1
),
m AS (SELECT op_unique_carrier, year, month, count(*) FILTER (WHERE cancelled = 0) AS flights FROM cur GROUP BY ALL)
SELECT m.op_unique_carrier, m.year, m.month, m.flights, coalesce(b.flights, 0) AS flights_2019,
       m.flights::DOUBLE / nullif(coalesce(b.flights, 0), 0) AS recovery
FROM m LEFT JOIN m b ON b.op_unique_carrier = m.op_unique_carrier AND b.month = m.month AND b.year = 2019
WHERE m.year IN (2020, 2021, 2022)
