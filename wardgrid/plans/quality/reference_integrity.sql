-- Broken links between cells, stations and population.
SELECT 'unmapped_neighbourhood' AS finding, admd_cd AS subject, count(*) AS cnt
FROM grid_cells
WHERE admd_cd NOT IN (SELECT admd_cd FROM station_areas WHERE ptr_vhcl_co IS NOT NULL)
GROUP BY admd_cd
UNION ALL
SELECT 'shared_neighbourhood', admd_cd, count(DISTINCT plbx_nm) AS cnt
FROM station_areas
GROUP BY admd_cd
HAVING cnt > 1
UNION ALL
SELECT 'unlocated_station', plbx_nm, count(*)
FROM station_areas LEFT JOIN police_stations USING (plbx_nm)
WHERE la IS NULL OR lo IS NULL
GROUP BY plbx_nm
UNION ALL
SELECT 'conflicting_cars', plbx_nm, count(DISTINCT ptr_vhcl_co) AS cnt
FROM station_areas
GROUP BY plbx_nm
HAVING cnt > 1
UNION ALL
SELECT 'unknown_cell', grid_id, count(*)
FROM floating_pop LEFT JOIN grid_cells USING (grid_id)
WHERE grid_id IS NOT NULL AND admd_cd IS NULL
GROUP BY grid_id
UNION ALL
SELECT 'wrong_district', grid_id, count(*)
FROM floating_pop JOIN grid_cells USING (grid_id)
WHERE gu_cd IS DISTINCT FROM left(admd_cd, 5)
GROUP BY grid_id
