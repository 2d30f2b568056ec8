-- The four-hour windows in which a station had at least as many urgent calls as cars.
-- Uses: timed_reports
WITH stations AS (
    SELECT admd_cd, plbx_nm, (max(ptr_vhcl_co) OVER (PARTITION BY plbx_nm))::INTEGER AS cars
    FROM station_areas
), windows AS (
    SELECT plbx_nm, cars, rcp_no, call_time - to_hours(unnest(range(4))) AS opening
    FROM timed_reports JOIN stations USING (admd_cd)
    WHERE urgent
)
SELECT plbx_nm, strftime(opening, '%Y%m%d') AS start_de, hour(opening)::INTEGER AS start_tm,
       count(DISTINCT rcp_no) AS urgent_cnt, cars AS ptr_vhcl_co
FROM windows
GROUP BY plbx_nm, opening, cars
HAVING urgent_cnt >= cars
