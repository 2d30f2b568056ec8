-- How often cell-hours in each band of the index really had a call.
-- Uses: timed_reports
WITH indexed AS (
    SELECT gu_cd, grid_id, stdr_de, stdr_tm,
           least(floor(round(avg(safe_idex), 6) / 10), 9)::INTEGER AS index_band
    FROM safety_mart
    GROUP BY ALL
), hit AS (
    SELECT i.*, count(rcp_no) AS calls, count(*) FILTER (urgent) AS urgent_calls
    FROM indexed i
    LEFT JOIN grid_cells c USING (grid_id)
    LEFT JOIN timed_reports r
      ON r.mtr_no = c.mtr_no AND rcp_de = stdr_de AND call_hour = stdr_tm::INTEGER
    GROUP BY ALL
)
SELECT gu_cd, index_band, count(*) AS cell_hours, count(*) FILTER (calls > 0) AS hit_hours,
       sum(calls)::BIGINT AS report_cnt, sum(urgent_calls)::BIGINT AS urgent_cnt,
       hit_hours / cell_hours AS hit_rate
FROM hit
GROUP BY gu_cd, index_band
