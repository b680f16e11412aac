-- Every (state abbreviation, state name) spelling used in legs and segments, with counts.
WITH p AS (
    SELECT origin_state_abr AS state_abr, origin_state_nm AS state_nm FROM flight_legs
    UNION ALL SELECT dest_state_abr, dest_state_nm FROM flight_legs
    UNION ALL SELECT origin_state_abr, origin_state_nm FROM segment_traffic
    UNION ALL SELECT dest_state_abr, dest_state_nm FROM segment_traffic
),
u AS (SELECT state_abr, state_nm, count(*) AS uses FROM p WHERE state_abr IS NOT NULL GROUP BY ALL)
SELECT state_abr, state_nm, uses,
       count(DISTINCT state_nm) OVER (PARTITION BY state_abr)
         + max(CASE WHEN state_nm IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY state_abr) AS spellings
FROM u
