-- Calls per neighbourhood-hour for each band of temperature or humidity.
-- Uses: timed_reports, newest_forecasts
WITH hours AS (
    SELECT f.*, count(rcp_no) AS calls
    FROM newest_forecasts f
    LEFT JOIN timed_reports r
      ON r.admd_cd = f.admd_cd AND rcp_de = frcst_de AND call_hour = left(frcst_time, 2)::INTEGER
    WHERE frcst_dta_ty IN ('T1H', 'REH') AND frcst_value IS NOT NULL
    GROUP BY ALL
)
SELECT left(admd_cd, 5) AS gu_cd, frcst_dta_ty, (5 * floor(frcst_value / 5))::INTEGER AS value_band,
       count(*) AS hour_cnt, sum(calls)::BIGINT AS report_cnt, avg(calls) AS reports_per_hour
FROM hours
GROUP BY ALL
