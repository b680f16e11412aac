-- Passengers of each month's traffic rows by what becomes of them in the route impact table.
-- Reads the results of the delay_monthly, traffic_monthly and epidemic_monthly statements under these names.
SELECT t.YEAR, t.MONTH, sum(p) AS reported, sum(CASE WHEN n > 0 THEN p ELSE 0 END) AS published,
       sum(CASE WHEN n > 1 THEN p * (n - 1) ELSE 0 END) AS repeated, sum(CASE WHEN m = 0 THEN p ELSE 0 END) AS no_delays,
       sum(CASE WHEN m > 0 AND n = 0 AND NOT fed THEN p ELSE 0 END) AS no_feed,
       sum(CASE WHEN m > 0 AND n = 0 AND fed THEN p ELSE 0 END) AS missing_value
FROM (
    SELECT r.YEAR, r.MONTH, any_value(coalesce(r.Passengers, 0)) AS p, count(d.YEAR) AS m,
           r.YEAR < 2020 OR (any_value(o.state) IS NOT NULL AND any_value(e.state) IS NOT NULL) AS fed,
           count(d.YEAR) FILTER (r.YEAR < 2020 OR (o.state IS NOT NULL AND e.state IS NOT NULL AND d.ARR_DELAY IS NOT NULL
               AND d.DEP_DELAY IS NOT NULL AND r.UNIQUE_CARRIER_NAME IS NOT NULL AND r.Passengers IS NOT NULL AND r.Seats IS NOT NULL
               AND r.Occupancy_Ratio IS NOT NULL AND r.Freight IS NOT NULL AND r.Mail IS NOT NULL AND r.Distance IS NOT NULL)) AS n
    FROM (SELECT *, row_number() OVER () AS id FROM traffic_monthly WHERE YEAR BETWEEN 2018 AND 2021) r
    LEFT JOIN delay_monthly d ON d.YEAR = r.YEAR AND d.MONTH = r.MONTH AND d.ORIGIN_STATE_NM = r.ORIGIN_STATE_NM
         AND d.DEST_STATE_NM = r.DEST_STATE_NM AND d.OP_UNIQUE_CARRIER = r.UNIQUE_CARRIER
    LEFT JOIN epidemic_monthly o ON o.CovidYear = r.YEAR AND o.CovidMonth = r.MONTH AND o.state = r.ORIGIN_STATE_ABR
    LEFT JOIN epidemic_monthly e ON e.CovidYear = r.YEAR AND e.CovidMonth = r.MONTH AND e.state = r.DEST_STATE_ABR
    GROUP BY r.id, r.YEAR, r.MONTH
) t GROUP BY ALL
