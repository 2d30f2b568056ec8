-- The reports that each job reads across all years, and all reports, per district and day.
SELECT read_name, gu_cd, rcp_de, count(*) AS row_cnt, count(DISTINCT rcp_no) AS report_cnt,
       count(*) FILTER (incd_emr_cd IN ('C0', 'C1')) AS urgent_cnt
FROM police_reports, (VALUES ('hazard'), ('camera'), ('statistics'), ('all')) reads(read_name)
WHERE CASE read_name
    WHEN 'hazard' THEN length(rcp_de) = 8 AND rcp_de[5:6] IN ('05', '06')
    WHEN 'camera' THEN length(rcp_de) = 8 AND rcp_de[5:6] IN ('06', '07')
    WHEN 'statistics' THEN rcp_de[5:8] = '0701'
    ELSE true
END
GROUP BY ALL
