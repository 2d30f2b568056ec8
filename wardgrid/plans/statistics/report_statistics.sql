-- Calls on 1 July of all years, by hour, neighbourhood and type as entered.
SELECT '20230701' AS stdr_de, rcp_tm AS stdr_tm, admd_cd, incd_ass_nm, max(gu_cd) AS gu_cd,
       max(ass_cl_nm) AS ass_cl_nm, count(*) AS dcr_co
FROM police_reports
WHERE substr(rcp_de, 5, 4) = '0701'
GROUP BY rcp_tm, admd_cd, incd_ass_nm
