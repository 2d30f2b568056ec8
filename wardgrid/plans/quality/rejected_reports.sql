-- The reports that fail a check, with the first reason.
SELECT rcp_no, rcp_de, rcp_tm, mtr_no, r.admd_cd, gu_cd, incd_emr_cd,
       CASE WHEN (regexp_full_match(rcp_de, '[0-9]{8}')
                  AND year(try_strptime(rcp_de, '%Y%m%d')) > 0) IS NOT TRUE THEN 'bad_day'
            WHEN (regexp_full_match(rcp_tm, '[0-9]{1,2}')
                  AND try_cast(rcp_tm AS INTEGER) <= 23) IS NOT TRUE THEN 'bad_hour'
            WHEN coalesce(mtr_no, '') = '' THEN 'no_cell'
            WHEN grid_id IS NULL THEN 'unknown_cell'
            WHEN gu_cd IS DISTINCT FROM left(c.admd_cd, 5) THEN 'wrong_district'
            WHEN r.admd_cd IS DISTINCT FROM c.admd_cd THEN 'wrong_neighbourhood'
            WHEN coalesce(incd_emr_cd, '') NOT IN ('C0', 'C1', 'C2', 'C3', 'C4') THEN 'bad_urgency'
       END AS reason
FROM police_reports r LEFT JOIN grid_cells c USING (mtr_no)
WHERE reason IS NOT NULL
