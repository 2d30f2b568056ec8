-- Camera efficiency and need with the women observed lately.
-- Uses: camera_factors, women_scoring_features
SELECT gu_cd, admd_cd, grid_id, stdr_tm,
       coalesce(10 * (v - min(v) OVER d) / nullif(max(v) OVER d - min(v) OVER d, 0), 0)
           AS women_score,
       unsafe_idex + land_score + report_score + women_score AS weak_score,
       cctv_score,
       100 - greatest(weak_score - cctv_score, 0) AS cctv_eff_idex,
       (round(cctv_eff_idex, 6) <= 40)::INTEGER AS need_cctv_co
FROM camera_factors
JOIN (SELECT *, women_pop_mean AS v FROM women_scoring_features) USING (gu_cd, grid_id, stdr_tm)
WINDOW d AS (PARTITION BY gu_cd)
