-- Every cell and hour of the window with its hazard, weather and usual population.
-- Uses: window_hours, hazard_ring_spread, weather_gap_fill, flow_weekday_profile
SELECT stdr_de, stdr_tm, grid_id, admd_cd, left(admd_cd, 5) AS gu_cd,
       coalesce(hazard_score, 0) AS hazard_score, atp_val, hd_val, day_nm,
       coalesce(weak_score, 0) AS weak_score
FROM grid_cells
JOIN window_hours ON true
LEFT JOIN hazard_ring_spread USING (grid_id, stdr_de, stdr_tm)
LEFT JOIN weather_gap_fill USING (admd_cd, stdr_de, stdr_tm)
LEFT JOIN flow_weekday_profile USING (grid_id, stdr_tm, day_nm)
