-- How each neighbourhood's cell-hours changed from 30 June to 1 July.
WITH means AS (
    SELECT stdr_de, gu_cd, admd_cd, grid_id, stdr_tm, avg(safe_idex) AS v
    FROM safety_mart
    GROUP BY ALL
)
SELECT gu_cd, admd_cd, count(a.v + b.v) AS both_cnt,
       count(*) FILTER (a.v IS NULL) AS new_cnt, count(*) FILTER (b.v IS NULL) AS gone_cnt,
       avg(abs(b.v - a.v)) AS mean_abs_change, max(abs(b.v - a.v)) AS max_abs_change,
       count(*) FILTER (round(a.v, 6) >= 60 AND round(b.v, 6) < 60) AS turned_unsafe_cnt
FROM (FROM means WHERE stdr_de = '20230630') a
FULL JOIN (FROM means WHERE stdr_de = '20230701') b USING (gu_cd, admd_cd, grid_id, stdr_tm)
GROUP BY ALL
