-- Control totals of both population feeds per district and month.
SELECT source_table, gu_cd, left(stdr_de, 6) AS stdr_ym, count(*) AS row_cnt,
       count(DISTINCT grid_id) AS cell_cnt, count(DISTINCT stdr_de) AS day_cnt,
       sum(people) AS people_sum
FROM (
    SELECT 'floating_pop' AS source_table, gu_cd, stdr_de, grid_id, fpop_co AS people
    FROM floating_pop
    UNION ALL
    SELECT 'women_pop', gu_cd, stdr_de, grid_id, pcel_tmzn_fml_co FROM women_pop
)
GROUP BY ALL
