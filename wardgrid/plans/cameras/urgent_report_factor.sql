-- The share of urgent calls per neighbourhood and hour in June and July, and its score.
-- Uses: timed_reports
WITH shares AS (
    SELECT gu_cd, admd_cd, strftime(call_time, '%H') AS stdr_tm, count(*) AS all_report_cnt,
           count(*) FILTER (urgent) AS urgent_report_cnt, avg(urgent::INTEGER) AS v
    FROM timed_reports
    WHERE month(call_day) IN (6, 7) AND gu_cd IS NOT NULL AND admd_cd IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (v), v AS urgent_share,
       coalesce(10 * (v - min(v) OVER d) / nullif(max(v) OVER d - min(v) OVER d, 0), 0)
           AS report_score
FROM shares
WINDOW d AS (PARTITION BY gu_cd)
