-- The unwatched hotspots of its district that a camera in each cell would reach.
-- Uses: unwatched_hotspots
SELECT site.grid_id, gu_cd, count(*) AS hotspot_cnt, sum(h.urgent_cnt)::BIGINT AS urgent_cnt,
       sum(h.urgent_cnt * [1.6, 0.7, 0.1][
           1 + greatest(abs(site.row_no - h.row_no), abs(site.clm_no - h.clm_no))
       ])::DOUBLE AS gain
FROM (FROM unwatched_hotspots JOIN grid_cells USING (grid_id)) h
JOIN grid_cells site ON left(site.admd_cd, 5) = gu_cd
 AND abs(site.row_no - h.row_no) <= 2 AND abs(site.clm_no - h.clm_no) <= 2
GROUP BY ALL
