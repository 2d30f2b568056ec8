-- The later half's hazard labels with features from the earlier half.
-- Uses: labelled_statistics, hazard_matches
SELECT gu_cd, stdr_de, stdr_tm, grid_id, hazard_score, match_level, COLUMNS('_hazard_mean$')
FROM (
    SELECT stdr_de, stdr_tm, day_nm, grid_id, hazard_score FROM labelled_statistics WHERE is_later
)
JOIN hazard_matches USING (grid_id, stdr_tm, day_nm)
WHERE NOT scoring
