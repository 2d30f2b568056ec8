-- The day's cell-hours with the factors of camera efficiency that need no model.
-- Uses: unsafe_index, land_use_factor, urgent_report_factor
-- Uses: camera_surveillance_scores, flow_hour_totals
SELECT gu_cd, admd_cd, grid_id, stdr_tm, unsafe_idex, coalesce(land_score, 0) AS land_score,
       coalesce(report_score, 0) AS report_score,
       if(coalesce(fpop_sum, 0) = 0, 10, coalesce(cctv_score, 0)) AS cctv_score
FROM unsafe_index
LEFT JOIN land_use_factor USING (gu_cd, admd_cd)
LEFT JOIN urgent_report_factor USING (gu_cd, admd_cd, stdr_tm)
LEFT JOIN camera_surveillance_scores USING (gu_cd, grid_id)
LEFT JOIN flow_hour_totals USING (gu_cd, grid_id, stdr_tm)
