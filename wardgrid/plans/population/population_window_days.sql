-- Daily control totals of each district's population windows.
-- Uses: window_rows
SELECT gu_cd, window_name, stdr_de, count(*) AS row_cnt, count(DISTINCT grid_id) AS cell_cnt,
       sum(people) AS people_sum
FROM (
    SELECT gu_cd, window_name, stdr_de, grid_id, people FROM window_rows
    UNION ALL
    SELECT gu_cd, 'flow_base', stdr_de, grid_id, fpop_co FROM floating_pop
    WHERE stdr_de BETWEEN '20220501' AND '20220630'
)
WHERE gu_cd IN (SELECT left(admd_cd, 5) FROM grid_cells)
GROUP BY ALL
