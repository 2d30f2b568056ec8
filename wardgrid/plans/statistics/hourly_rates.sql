-- Neighbourhood efficiency scaled to 40-89 within each district and hour.
SELECT stdr_de, stdr_tm, gu_cd, admd_cd,
       CASE WHEN stdr_tm BETWEEN '07' AND '14' THEN '1'
            WHEN stdr_tm BETWEEN '15' AND '20' THEN '2' ELSE '3' END AS cctv_tmzn_cd,
       40 + 49 * ((cctv_eff_idex - min(cctv_eff_idex) OVER peers)
           / nullif(max(cctv_eff_idex) OVER peers - min(cctv_eff_idex) OVER peers, 0)) AS rate
FROM camera_neighbourhood_mart
WINDOW peers AS (PARTITION BY stdr_de, gu_cd, stdr_tm)
