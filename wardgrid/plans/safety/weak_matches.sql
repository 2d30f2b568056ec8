-- Each slot's exposure features, from the first level that has history.
-- Uses: history_matches
SELECT *
FROM history_matches
QUALIFY match_level = min(match_level) OVER (PARTITION BY scoring, grid_id, stdr_tm, day_nm)
