-- Hourly population totals per neighbourhood.
SELECT stdr_de, stdr_tm, admd_cd, count(*) AS row_cnt, sum(fpop_co) AS fpop_sum,
       max(fpop_co) AS fpop_max
FROM floating_pop LEFT JOIN grid_cells USING (grid_id)
GROUP BY ALL
