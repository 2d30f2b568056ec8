-- Hazard per cell and hour where mostly serious incidents make an hour important.
-- Uses: timed_reports
WITH counted AS (
    SELECT '2023' || substr(rcp_de, 5) AS stdr_de, call_hour AS stdr_tm, grid_id,
           count(*) AS report_cnt,
           count(*) FILTER (incd_ass_nm IN (
               'armed threat', 'fist fight', 'forced door', 'broken window', 'stolen bicycle'
           )) AS serious_cnt,
           count(*) FILTER (incd_emr_cd = 'C0') AS c0_cnt,
           count(*) FILTER (incd_emr_cd = 'C1') AS c1_cnt
    FROM timed_reports r
    JOIN grid_cells c ON r.mtr_no = c.mtr_no AND r.gu_cd = left(c.admd_cd, 5)
    WHERE month(call_day) IN (5, 6)
    GROUP BY ALL
)
SELECT * EXCLUDE (c0_cnt, c1_cnt),
       report_cnt::DOUBLE * if(serious_cnt > report_cnt / 2, 5, 1)
           * CASE WHEN c0_cnt > 0 THEN 30 WHEN c1_cnt > 0 THEN 10 ELSE 1 END AS hazard_score,
       (serious_cnt > report_cnt / 2 AND c0_cnt > 0)::INTEGER AS priority
FROM counted
