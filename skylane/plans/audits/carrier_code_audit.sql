-- Carrier codes used by legs or segments, with row counts, listed descriptions and the issue found.
WITH l AS (SELECT op_unique_carrier AS code, count(*) AS leg_rows FROM flight_legs GROUP BY ALL),
s AS (SELECT unique_carrier AS code, count(*) AS segment_rows FROM segment_traffic GROUP BY ALL),
c AS (SELECT code, count(*) AS descriptions FROM carrier_lookup GROUP BY ALL),
codes AS (SELECT code FROM l UNION SELECT code FROM s)
SELECT codes.code, coalesce(l.leg_rows, 0) AS leg_rows, coalesce(s.segment_rows, 0) AS segment_rows,
       coalesce(c.descriptions, 0) AS descriptions,
       CASE WHEN coalesce(c.descriptions, 0) = 0 THEN 'missing' WHEN c.descriptions > 1 THEN 'ambiguous' END AS issue
FROM codes LEFT JOIN l USING (code) LEFT JOIN s USING (code) LEFT JOIN c USING (code)
WHERE codes.code IS NOT NULL
