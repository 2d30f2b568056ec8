-- Both models' inputs for every cell and hour of a week, each from its first level with history.
-- Uses: labelled_statistics
WITH slots AS (
    SELECT strftime(day, '%Y%m%d') AS scored_de, stdr_tm::INTEGER AS stdr_tm, grid_id, admd_cd,
           left(admd_cd, 5) AS gu_cd, isodow(day) - 1 AS day_nm
    FROM grid_cells, range(24) hours(stdr_tm),
         generate_series(DATE '2023-07-02', DATE '2023-07-08', INTERVAL 1 DAY) days(day)
), keyed AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS match_level,
           unnest([concat_ws('/', grid_id, stdr_tm, day_nm), concat_ws('/', grid_id, stdr_tm),
                   concat_ws('/', grid_id, day_nm), grid_id, admd_cd]) AS match_key
    FROM (FROM slots UNION ALL BY NAME FROM labelled_statistics WHERE is_later)
), means AS (
    SELECT gu_cd, match_level, match_key, avg(COLUMNS('_(mean|max)$'))
    FROM keyed
    WHERE is_later
    GROUP BY ALL
), matches AS (
    SELECT k.scored_de AS stdr_de, k.stdr_tm, k.grid_id, m.*
    FROM keyed k JOIN means m USING (gu_cd, match_level, match_key)
    WHERE k.scored_de IS NOT NULL
), hazard AS (
    FROM matches
    WHERE apt_hazard_mean IS NOT NULL
    QUALIFY match_level = min(match_level) OVER (PARTITION BY stdr_de, stdr_tm, grid_id)
), weak AS (
    FROM matches
    QUALIFY match_level = min(match_level) OVER (PARTITION BY stdr_de, stdr_tm, grid_id)
)
SELECT stdr_de, stdr_tm, grid_id, gu_cd,
       h.match_level AS hazard_level, h.tm_hazard_mean, h.day_hazard_mean,
       if(h.match_level IS NULL, NULL, coalesce(h.hd_hazard_mean, -1)) AS hd_hazard_mean,
       h.apt_hazard_mean, h.grid_hazard_mean,
       w.match_level AS weak_level, w.tm_weak_mean, w.day_weak_mean, w.grid_weak_mean,
       w.grid_weak_max
FROM hazard h FULL JOIN weak w USING (stdr_de, stdr_tm, grid_id, gu_cd)
