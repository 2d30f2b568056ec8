-- Each cell's camera points, scaled to 17 within its district.
WITH cells AS (
    SELECT grid_id, admd_cd, left(admd_cd, 5) AS gu_cd, if(cctv_co > 6, 25, 4 * cctv_co) AS points
    FROM grid_cells
)
SELECT *,
       round(17 * (points - min(points) OVER d)
           / nullif(max(points) OVER d - min(points) OVER d, 0), 2) AS mitigation_score
FROM cells
WINDOW d AS (PARTITION BY gu_cd)
