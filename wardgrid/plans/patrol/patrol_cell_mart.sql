-- Per band and station, the safety and position of its active cells.
-- Uses: window_rows
WITH bands AS (
    SELECT gu_cd, grid_id, stdr_tm::INTEGER // 4 AS ptr_tmzn_cd, avg(safe_idex) AS safe_idex
    FROM safety_mart
    WHERE stdr_de = '20230701'
    GROUP BY ALL
)
SELECT gu_cd, plbx_nm, ptr_tmzn_cd, grid_id, admd_cd, cnt_x_crd, cnt_y_crd, safe_idex, ptr_vhcl_co
FROM bands
SEMI JOIN (FROM window_rows WHERE window_name = 'flow_patrol') USING (gu_cd, grid_id)
JOIN grid_cells USING (grid_id)
JOIN (SELECT DISTINCT admd_cd, plbx_nm FROM station_areas WHERE ptr_vhcl_co IS NOT NULL)
    USING (admd_cd)
JOIN (SELECT plbx_nm, max(ptr_vhcl_co)::INTEGER AS ptr_vhcl_co FROM station_areas GROUP BY ALL)
    USING (plbx_nm)
