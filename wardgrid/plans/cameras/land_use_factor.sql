-- Each neighbourhood's land shares and their weighted score.
WITH shares AS (
    SELECT sgg_cd AS gu_cd, admd_cd, count(*) AS lot_cnt,
           avg(if(spfc1 IN ('11', '12', '13', '14', '15'), 1, 0)) AS residential_share,
           avg(if(spfc1 IN ('21', '22', '23', '24'), 1, 0)) AS commercial_share,
           avg(if(spfc1 IN ('31', '32', '33'), 1, 0)) AS industrial_share,
           nullif(1.4 * residential_share + 1.35 * commercial_share + 1.25 * industrial_share, 0)
               AS v
    FROM land_lots
    WHERE sgg_cd IS NOT NULL AND admd_cd IS NOT NULL
    GROUP BY sgg_cd, admd_cd
)
SELECT * EXCLUDE (v),
       coalesce(10 * (v - min(v) OVER d) / nullif(max(v) OVER d - min(v) OVER d, 0), 0)
           AS land_score
FROM shares
WINDOW d AS (PARTITION BY gu_cd)
