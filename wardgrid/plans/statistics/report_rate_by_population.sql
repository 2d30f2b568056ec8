-- Calls per thousand people for each neighbourhood and hour in May and June of the base year.
-- Uses: timed_reports
WITH calls AS (
    SELECT c.admd_cd, call_hour AS stdr_tm, count(*) AS n
    FROM timed_reports JOIN grid_cells c USING (mtr_no)
    WHERE rcp_de BETWEEN '20220501' AND '20220630'
    GROUP BY ALL
), people AS (
    SELECT admd_cd, stdr_tm::INTEGER AS stdr_tm, sum(fpop_co) AS n
    FROM floating_pop JOIN grid_cells USING (grid_id)
    WHERE stdr_de BETWEEN '20220501' AND '20220630'
    GROUP BY ALL
)
SELECT admd_cd, stdr_tm, coalesce(calls.n, 0) AS report_cnt, coalesce(people.n, 0) AS people_sum,
       1000 * report_cnt / nullif(people_sum, 0) AS reports_per_1000
FROM (SELECT DISTINCT admd_cd, unnest(range(24))::INTEGER AS stdr_tm FROM grid_cells)
LEFT JOIN calls USING (admd_cd, stdr_tm)
LEFT JOIN people USING (admd_cd, stdr_tm)
