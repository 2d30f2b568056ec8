-- The safety index with mean past labels in place of predictions.
WITH parts AS (
    SELECT grid_id, stdr_tm, left(c.admd_cd, 5) AS gu_cd, if(cctv_co > 6, 25, 4 * cctv_co) AS p,
           ln(1 + coalesce(avg(hazard_score), 0)) AS h, coalesce(avg(weak_score), 0) AS w
    FROM (SELECT *, unnest(range(24))::INTEGER AS stdr_tm FROM grid_cells) c
    LEFT JOIN labelled_hours USING (grid_id, stdr_tm)
    GROUP BY ALL
), scaled AS (
    SELECT grid_id, stdr_tm, gu_cd,
           65 * (h - min(h) OVER d) / nullif(max(h) OVER d - min(h) OVER d, 0) AS hazard_score,
           18 * (w - min(w) OVER d) / nullif(max(w) OVER d - min(w) OVER d, 0) AS weak_score,
           17 * (p - min(p) OVER d) / nullif(max(p) OVER d - min(p) OVER d, 0) AS mitigation_score,
           100 - hazard_score - weak_score + mitigation_score AS s
    FROM parts
    WINDOW d AS (PARTITION BY gu_cd)
)
SELECT * EXCLUDE (s),
       coalesce(100 * (s - min(s) OVER g) / nullif(max(s) OVER g - min(s) OVER g, 0), 0)
           AS safe_idex
FROM scaled
WINDOW g AS (PARTITION BY gu_cd)
