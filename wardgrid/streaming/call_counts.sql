-- Hourly counts of calls by neighbourhood and type.
-- Uses: timed_reports
SELECT rcp_de AS stdr_de, call_hour AS stdr_tm, admd_cd, incd_ass_nm, max(gu_cd) AS gu_cd,
       max(ass_cl_nm) AS ass_cl_nm, count(*) AS dcr_co, count(*) FILTER (urgent) AS urgent_cnt
FROM timed_reports
GROUP BY ALL
