-- Every cell's nearest camera in its district, from comparing it with all of them.
SELECT cell.grid_id, cell.admd_cd[:5] AS gu_cd, camera.grid_id AS camera_grid_id,
       50 * sqrt((cell.row_no::INT - camera.row_no) ** 2 + (cell.clm_no::INT - camera.clm_no) ** 2)
           AS distance_m,
       camera.cctv_co AS camera_cnt
FROM grid_cells cell
LEFT JOIN grid_cells camera ON camera.admd_cd[:5] = cell.admd_cd[:5] AND camera.cctv_co > 0
QUALIFY row_number() OVER (PARTITION BY cell.grid_id ORDER BY distance_m, camera.grid_id) = 1
