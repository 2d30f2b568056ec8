-- The day's safety index turned upside down and scaled to 70 within each district.
WITH cell_hours AS (
    SELECT gu_cd, admd_cd, grid_id, stdr_tm, 100 - avg(safe_idex) AS v
    FROM safety_mart
    WHERE stdr_de = '20230701'
    GROUP BY ALL
)
SELECT * EXCLUDE (v),
       coalesce(70 * (v - min(v) OVER d) / nullif(max(v) OVER d - min(v) OVER d, 0), 0)
           AS unsafe_idex
FROM cell_hours
WINDOW d AS (PARTITION BY gu_cd)
