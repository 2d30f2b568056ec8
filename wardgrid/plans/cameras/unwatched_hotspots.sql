-- The cells with urgent calls and no camera of their district within two cells.
SELECT grid_id, left(c.admd_cd, 5) AS gu_cd, count(DISTINCT rcp_no) AS urgent_cnt,
       rank() OVER (PARTITION BY left(c.admd_cd, 5) ORDER BY urgent_cnt DESC) AS hotspot_rank
FROM grid_cells c JOIN police_reports USING (mtr_no)
WHERE incd_emr_cd IN ('C0', 'C1')
  AND NOT EXISTS (
      FROM grid_cells n
      WHERE n.cctv_co > 0 AND left(n.admd_cd, 5) = left(c.admd_cd, 5)
        AND abs(n.row_no - c.row_no) <= 2 AND abs(n.clm_no - c.clm_no) <= 2
  )
GROUP BY grid_id, c.admd_cd
