-- Each cell's runs of consecutive hours with calls.
-- Uses: timed_reports
WITH calls AS (
    SELECT grid_id, call_time, urgent,
           call_time - to_hours(dense_rank() OVER (PARTITION BY grid_id ORDER BY call_time)) AS run
    FROM timed_reports JOIN grid_cells USING (mtr_no)
)
SELECT grid_id, strftime(min(call_time), '%Y%m%d') AS start_de,
       hour(min(call_time))::INTEGER AS start_tm, count(DISTINCT call_time)::INTEGER AS hour_cnt,
       count(*) AS report_cnt, count(*) FILTER (urgent) AS urgent_cnt
FROM calls
GROUP BY grid_id, run
