-- Each cell's hazard per hour of all years, with half of it spread to both adjacent hours.
-- Uses: timed_reports
WITH hours AS (
    SELECT grid_id, call_time, count(*) AS calls,
           calls * if(hour(call_time) BETWEEN 14 AND 17, 5, 1)
               * CASE WHEN bool_or(incd_emr_cd = 'C0') THEN 30
                      WHEN bool_or(incd_emr_cd = 'C1') THEN 10 ELSE 1 END AS base
    FROM timed_reports r
    JOIN grid_cells c ON r.mtr_no = c.mtr_no AND r.gu_cd = left(c.admd_cd, 5)
    GROUP BY grid_id, call_time
), shares AS (
    SELECT *, call_time + to_hours(step) AS moment
    FROM (SELECT *, unnest([-1, 0, 1]) AS step FROM hours)
)
SELECT strftime(moment, '%Y%m%d') AS stdr_de, hour(moment)::INTEGER AS stdr_tm, grid_id,
       sum(if(step = 0, calls, 0))::BIGINT AS report_cnt,
       sum(base / if(step = 0, 1, 2)) AS hazard_score
FROM shares
GROUP BY ALL
