-- Dated periods of each carrier's trading name, by the name on most segments of each month.
WITH seg AS (SELECT DISTINCT ON (segment_id) * FROM segment_traffic),
named AS (
    SELECT unique_carrier, make_date(year, month, 1) AS start, count(*) AS n,
           CASE WHEN contains(unique_carrier_name, 'fka') OR contains(unique_carrier_name, 'f/k/a')
                    THEN regexp_split_to_array(unique_carrier_name, ' fka | f/k/a ')[1]
                ELSE regexp_split_to_array(unique_carrier_name, ' dba | d/b/a ')[-1] END AS name
    FROM seg GROUP BY ALL
),
monthly AS (
    SELECT unique_carrier, start, name FROM named
    QUALIFY row_number() OVER (PARTITION BY unique_carrier, start ORDER BY n DESC, name) = 1
),
changes AS (
    SELECT * FROM monthly
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY unique_carrier ORDER BY start)
)
SELECT unique_carrier, name, start AS valid_from,
       CAST(lead(start) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to, lead(start) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY unique_carrier ORDER BY start)
