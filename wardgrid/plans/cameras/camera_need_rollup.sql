-- Hourly efficiency of neighbourhoods and districts, with the need of their cells' first hours.
-- Uses: camera_efficiency_from_profile
WITH firsts AS (
    SELECT *, if(stdr_tm = min(stdr_tm) OVER (PARTITION BY grid_id), need_cctv_co, 0) AS need
    FROM camera_efficiency_from_profile
), levels AS (
    SELECT unnest(['neighbourhood', 'district']) AS area_level, gu_cd,
           unnest([admd_cd, NULL]) AS admd_cd, stdr_tm, cctv_eff_idex, need
    FROM firsts
)
SELECT area_level, gu_cd, admd_cd, stdr_tm, avg(cctv_eff_idex) AS cctv_eff_idex,
       (sum(sum(need)) OVER (PARTITION BY gu_cd, admd_cd))::BIGINT AS need_cctv_co
FROM levels
GROUP BY area_level, gu_cd, admd_cd, stdr_tm
