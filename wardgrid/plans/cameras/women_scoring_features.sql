-- The recent Saturdays' profile and the stops nearby for each cell-hour of the run day.
-- Uses: window_rows, bus_stops_near_cells
SELECT gu_cd, grid_id, stdr_tm, coalesce(avg(people), 0) AS women_pop_mean,
       coalesce(max(people), 0) AS women_pop_max, coalesce(max(bus_stop_cnt), 0) AS bus_stop_cnt,
       5 AS day_nm
FROM (SELECT DISTINCT gu_cd, grid_id, stdr_tm FROM safety_mart WHERE stdr_de = '20230701')
LEFT JOIN (FROM window_rows WHERE window_name = 'women_scoring' AND day_nm = 5)
    USING (gu_cd, grid_id, stdr_tm)
LEFT JOIN bus_stops_near_cells USING (grid_id)
GROUP BY gu_cd, grid_id, stdr_tm
