-- The weighted cameras in and around each cell, and their score.
WITH covered AS (
    SELECT c.grid_id, left(c.admd_cd, 5) AS gu_cd,
           sum(coalesce(n.cctv_co, 0) * [1.6, 0.7, 0.1][
               1 + greatest(abs(c.row_no - n.row_no), abs(c.clm_no - n.clm_no))
           ])::DOUBLE AS v
    FROM grid_cells c
    JOIN grid_cells n ON left(c.admd_cd, 5) = left(n.admd_cd, 5)
     AND abs(c.row_no - n.row_no) <= 2 AND abs(c.clm_no - n.clm_no) <= 2
    GROUP BY ALL
)
SELECT grid_id, gu_cd, v AS cover,
       coalesce(10 * (v - min(v) OVER d) / nullif(max(v) OVER d - min(v) OVER d, 0), 0)
           AS cctv_score
FROM covered
WINDOW d AS (PARTITION BY gu_cd)
