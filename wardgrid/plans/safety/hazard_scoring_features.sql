-- The hazard model's inputs for a Sunday.
-- Uses: hazard_matches
SELECT grid_id, stdr_tm, admd_cd, gu_cd, match_level, COLUMNS('_hazard_mean$')
FROM hazard_matches
WHERE scoring
