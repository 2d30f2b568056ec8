-- The population profile of the whole history per cell, hour and weekday.
SELECT grid_id, stdr_tm, (isodow(strptime(stdr_de, '%Y%m%d')) - 1)::INTEGER AS day_nm,
       count(*) AS row_cnt, avg(fpop_co) AS fpop_mean, max(fpop_co) AS fpop_max
FROM floating_pop
WHERE grid_id IS NOT NULL AND fpop_co IS NOT NULL
GROUP BY ALL
