-- The silhouette of each beat's neighbourhoods, from the distances between all its cells.
-- Uses: patrol_cell_grades
WITH points AS (
    SELECT gu_cd, plbx_nm, ptr_tmzn_cd, grid_id, admd_cd, weight, cnt_x_crd AS x, cnt_y_crd AS y
    FROM patrol_cell_grades JOIN grid_cells USING (grid_id)
), sums AS (
    SELECT p.*, q.admd_cd AS other, sum(q.weight) AS size,
           sum(q.weight * sqrt((p.x - q.x) ** 2 + (p.y - q.y) ** 2)) AS distance
    FROM points p JOIN points q USING (gu_cd, plbx_nm, ptr_tmzn_cd)
    GROUP BY ALL
), means AS (
    SELECT gu_cd, plbx_nm, ptr_tmzn_cd, grid_id, admd_cd, weight,
           min(distance / nullif(size - 1, 0)) FILTER (other = admd_cd) AS a,
           min(distance / size) FILTER (other <> admd_cd) AS b
    FROM sums
    GROUP BY ALL
)
SELECT gu_cd, plbx_nm, ptr_tmzn_cd, count(DISTINCT admd_cd) AS zone_cnt,
       sum(weight)::BIGINT AS point_cnt,
       if(zone_cnt = 1, NULL, sum(weight * coalesce((b - a) / nullif(greatest(a, b), 0), 0)))
           / point_cnt AS silhouette
FROM means
GROUP BY gu_cd, plbx_nm, ptr_tmzn_cd
