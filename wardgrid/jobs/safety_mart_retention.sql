-- What expiring the days up to 30 June leaves of each district.
SELECT gu_cd, count(*) AS rows_before, count(*) FILTER (expired) AS rows_removed,
       count(*) FILTER (NOT expired) AS rows_kept,
       count(DISTINCT stdr_de) FILTER (expired) AS days_removed,
       min(stdr_de) FILTER (NOT expired) AS oldest_de
FROM (SELECT *, stdr_de <= '20230630' AS expired FROM safety_mart)
GROUP BY ALL
