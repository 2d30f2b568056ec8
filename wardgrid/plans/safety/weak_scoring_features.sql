-- The exposure model's inputs for a Sunday.
-- Uses: weak_matches
SELECT grid_id, stdr_tm, admd_cd, gu_cd, match_level, COLUMNS('_weak_(mean|max)$')
FROM weak_matches
WHERE scoring
