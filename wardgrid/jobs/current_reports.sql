-- The newest version of each report.
SELECT rcp_no, rcp_de, rcp_tm, mtr_no, admd_cd, gu_cd, incd_emr_cd, incd_ass_nm, ass_cl_nm, load_ts
FROM police_reports
QUALIFY 1 = row_number() OVER (
    PARTITION BY rcp_no
    ORDER BY load_ts DESC,
             incd_emr_cd, rcp_de, rcp_tm, mtr_no, admd_cd, gu_cd, incd_ass_nm, ass_cl_nm
)
