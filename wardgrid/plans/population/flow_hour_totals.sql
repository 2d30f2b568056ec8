-- All people per cell and hour of day in the latest April to June on record.
-- Uses: window_rows
SELECT gu_cd, grid_id, stdr_tm, data_year, sum(people) AS fpop_sum
FROM window_rows
WHERE window_name = 'flow_camera' AND grid_id IS NOT NULL
GROUP BY ALL
