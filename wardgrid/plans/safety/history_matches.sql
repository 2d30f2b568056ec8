-- For each slot that is trained on or scored, the mean statistics of its history at every level.
-- Uses: labelled_statistics
WITH slots AS (
    SELECT DISTINCT false AS scoring, gu_cd, admd_cd, grid_id, stdr_tm, day_nm
    FROM labelled_statistics
    WHERE is_later
    UNION ALL
    SELECT true, left(admd_cd, 5), admd_cd, grid_id, unnest(range(24))::INTEGER, 6 FROM grid_cells
), keyed AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS match_level,
           unnest([concat_ws('/', grid_id, stdr_tm, day_nm), concat_ws('/', grid_id, stdr_tm),
                   concat_ws('/', grid_id, day_nm), grid_id, admd_cd]) AS match_key
    FROM (FROM slots UNION ALL BY NAME SELECT *, is_later AS scoring FROM labelled_statistics)
), means AS (
    SELECT scoring, gu_cd, match_level, match_key, avg(COLUMNS('_(mean|max)$'))
    FROM keyed
    WHERE is_later IS NOT NULL
    GROUP BY ALL
)
SELECT k.admd_cd, k.grid_id, k.stdr_tm, k.day_nm, m.*
FROM keyed k JOIN means m USING (scoring, gu_cd, match_level, match_key)
WHERE k.is_later IS NULL
