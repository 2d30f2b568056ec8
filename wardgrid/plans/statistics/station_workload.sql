-- Each station's distinct calls per patrol band.
-- Uses: timed_reports
WITH bands AS (
    SELECT *, unnest(range(6))::INTEGER AS ptr_tmzn_cd
    FROM (SELECT plbx_nm, max(ptr_vhcl_co)::INTEGER AS cars FROM station_areas GROUP BY ALL)
), calls AS (
    SELECT plbx_nm, call_hour // 4 AS ptr_tmzn_cd, rcp_no, urgent
    FROM timed_reports JOIN station_areas USING (admd_cd)
)
SELECT plbx_nm, ptr_tmzn_cd, count(DISTINCT rcp_no) AS report_cnt,
       count(DISTINCT rcp_no) FILTER (urgent) AS urgent_cnt, cars AS ptr_vhcl_co,
       report_cnt / nullif(cars, 0) AS reports_per_car
FROM bands LEFT JOIN calls USING (plbx_nm, ptr_tmzn_cd)
GROUP BY plbx_nm, ptr_tmzn_cd, cars
