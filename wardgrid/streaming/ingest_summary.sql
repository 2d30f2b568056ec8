-- The distinct reports per status, district as entered and day of arrival.
-- Uses: timed_reports
WITH accepted AS (
    SELECT DISTINCT * EXCLUDE (call_day, call_hour, call_time, urgent) FROM timed_reports
), stored AS (
    SELECT 'accepted' AS status, * FROM accepted
    UNION ALL
    SELECT 'rejected', * FROM (FROM police_reports EXCEPT FROM accepted)
)
SELECT status, gu_cd, strftime(load_ts, '%Y%m%d') AS load_de, count(*) AS row_cnt,
       count(DISTINCT rcp_no) AS report_cnt,
       count(*) FILTER (
           status = 'accepted' AND load_ts::DATE - try_strptime(rcp_de, '%Y%m%d')::DATE >= 2
       ) AS late_cnt
FROM stored
GROUP BY ALL
