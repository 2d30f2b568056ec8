-- The hourly mean index of neighbourhoods and districts.
SELECT 'neighbourhood' AS area_level, stdr_de, stdr_tm, gu_cd, admd_cd, count(*) AS row_cnt,
       avg(safe_idex) AS safe_idex
FROM safety_mart
GROUP BY ALL
UNION ALL
SELECT 'district', stdr_de, stdr_tm, gu_cd, NULL, count(*), avg(safe_idex)
FROM safety_mart
GROUP BY ALL
