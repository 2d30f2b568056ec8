-- Mean people per cell, hour and weekday in May and June of the base year.
SELECT grid_id, stdr_tm::INTEGER AS stdr_tm,
       (isodow(strptime(stdr_de, '%Y%m%d')) - 1)::INTEGER AS day_nm, gu_cd,
       avg(fpop_co) AS weak_score
FROM floating_pop JOIN grid_cells USING (grid_id)
WHERE stdr_de BETWEEN '20220501' AND '20220630' AND gu_cd = left(admd_cd, 5)
GROUP BY ALL
