-- The later half's exposure labels with features from the earlier half.
-- Uses: labelled_statistics, weak_matches
SELECT gu_cd, stdr_de, stdr_tm, grid_id, weak_score, match_level, COLUMNS('_weak_(mean|max)$')
FROM (SELECT stdr_de, stdr_tm, day_nm, grid_id, weak_score FROM labelled_statistics WHERE is_later)
JOIN weak_matches USING (grid_id, stdr_tm, day_nm)
WHERE NOT scoring
