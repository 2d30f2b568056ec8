-- Connected areas of unsafe cells, found by passing the least id along until nothing changes.
WITH RECURSIVE unsafe AS (
    SELECT left(c.admd_cd, 5) AS gu_cd, stdr_tm::INTEGER // 4 AS ptr_tmzn_cd, grid_id, row_no,
           clm_no, avg(safe_idex) AS mean
    FROM safety_mart JOIN grid_cells c USING (grid_id)
    WHERE stdr_de = '20230701'
    GROUP BY ALL
    HAVING round(mean, 6) < 60
), touching AS (
    SELECT ptr_tmzn_cd, a.grid_id, b.grid_id AS other
    FROM unsafe a JOIN unsafe b USING (gu_cd, ptr_tmzn_cd)
    WHERE abs(a.row_no - b.row_no) <= 1 AND abs(a.clm_no - b.clm_no) <= 1
), reached AS (
    SELECT ptr_tmzn_cd, grid_id, grid_id AS origin FROM unsafe
    UNION
    SELECT ptr_tmzn_cd, other, origin
    FROM reached JOIN touching USING (ptr_tmzn_cd, grid_id)
    WHERE origin < other
)
SELECT gu_cd, ptr_tmzn_cd, zone_id, count(*) AS cell_cnt, avg(mean) AS mean_safe_idex,
       min(mean) AS min_safe_idex
FROM unsafe
JOIN (SELECT ptr_tmzn_cd, grid_id, min(origin) AS zone_id FROM reached GROUP BY ALL)
    USING (ptr_tmzn_cd, grid_id)
GROUP BY ALL
