-- June's counts of women with May's profile and the stops nearby.
-- Uses: window_rows, bus_stops_near_cells
WITH history AS (
    SELECT gu_cd, grid_id, stdr_tm, day_nm, avg(people) AS women_pop_mean,
           max(people) AS women_pop_max
    FROM window_rows
    WHERE window_name = 'women_history' AND people IS NOT NULL
    GROUP BY ALL
)
SELECT gu_cd, stdr_de, stdr_tm, grid_id, people AS women_pop, women_pop_mean, women_pop_max,
       coalesce(bus_stop_cnt, 0) AS bus_stop_cnt,
       (day_nm = 0)::INTEGER AS weekday_mon, (day_nm = 1)::INTEGER AS weekday_tue,
       (day_nm = 2)::INTEGER AS weekday_wed, (day_nm = 3)::INTEGER AS weekday_thu,
       (day_nm = 4)::INTEGER AS weekday_fri, (day_nm = 5)::INTEGER AS weekday_sat,
       (day_nm = 6)::INTEGER AS weekday_sun
FROM window_rows
JOIN history USING (gu_cd, grid_id, stdr_tm, day_nm)
LEFT JOIN bus_stops_near_cells USING (grid_id)
WHERE window_name = 'women_labels' AND people IS NOT NULL
