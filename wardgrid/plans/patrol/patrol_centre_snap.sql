-- Each beat's weighted centre, moved onto one of the station's cells if it lies on none.
-- Uses: patrol_cell_grades
WITH cells AS (
    FROM patrol_cell_grades JOIN grid_cells USING (grid_id)
), centres AS (
    SELECT gu_cd, plbx_nm, ptr_tmzn_cd, sum(weight * cnt_x_crd) / sum(weight) AS x,
           sum(weight * cnt_y_crd) / sum(weight) AS y
    FROM cells
    GROUP BY ALL
), moves AS (
    SELECT p.*, grid_id, cnt_x_crd, cnt_y_crd,
           abs(row_no - floor((x - 826208.991787 + 0.00001) / 50))
               + (clm_no - floor((y - 1775954.14739 + 0.00001) / 50)) ** 2 AS cost
    FROM centres p JOIN cells USING (gu_cd, plbx_nm)
)
SELECT gu_cd, plbx_nm, ptr_tmzn_cd, grid_id, cost > 0 AS moved,
       if(moved, cnt_x_crd, x) AS post_x, if(moved, cnt_y_crd, y) AS post_y
FROM moves
QUALIFY 1 = row_number() OVER (PARTITION BY gu_cd, plbx_nm, ptr_tmzn_cd ORDER BY cost, grid_id)
