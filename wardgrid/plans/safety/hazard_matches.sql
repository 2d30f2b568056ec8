-- Each slot's hazard features, from the first level that knows a temperature.
-- Uses: history_matches
SELECT * REPLACE (coalesce(hd_hazard_mean, -1) AS hd_hazard_mean)
FROM history_matches
WHERE apt_hazard_mean IS NOT NULL
QUALIFY match_level = min(match_level) OVER (PARTITION BY scoring, grid_id, stdr_tm, day_nm)
