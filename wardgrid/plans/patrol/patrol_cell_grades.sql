-- Each beat's cells graded by their rank and their index.
-- Uses: patrol_cell_mart
SELECT gu_cd, plbx_nm, ptr_tmzn_cd, grid_id, safe_idex, count(*) OVER beat AS cell_cnt,
       rank() OVER (beat ORDER BY round(safe_idex, 6)) AS safe_rank,
       CASE WHEN 10 * safe_rank >= cell_cnt THEN 'safe'
            WHEN round(safe_idex, 6) < 60 THEN 'danger' ELSE 'caution' END AS safe_grade,
       if(safe_grade = 'danger', 14, 1) AS weight
FROM patrol_cell_mart
WINDOW beat AS (PARTITION BY gu_cd, plbx_nm, ptr_tmzn_cd)
