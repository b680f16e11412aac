-- Domestic passengers per state-to-state route and month of 2020-2022 against the same 2019 month.
WITH seg AS (SELECT DISTINCT ON (segment_id) * FROM segment_traffic WHERE data_source IN ('DU', 'DF')),
m AS (
    SELECT origin_state_abr, dest_state_abr, year, month, sum(passengers) AS passengers FROM seg
    WHERE origin_state_abr IS NOT NULL AND dest_state_abr IS NOT NULL GROUP BY ALL
)
SELECT m.origin_state_abr, m.dest_state_abr, m.year, m.month, m.passengers, b.passengers AS passengers_2019,
       m.passengers / nullif(b.passengers, 0) AS recovery
FROM m LEFT JOIN m b ON b.origin_state_abr = m.origin_state_abr AND b.dest_state_abr = m.dest_state_abr
                    AND b.month = m.month AND b.year = 2019
WHERE m.year IN (2020, 2021, 2022)
