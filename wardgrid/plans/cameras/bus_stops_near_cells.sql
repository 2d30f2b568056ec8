-- The stops whose distance from a cell rounds to half a kilometre or less.
SELECT grid_id, count(*) AS bus_stop_cnt
FROM grid_cells
JOIN bus_stops ON 0.505 > 2 * 6371 * asin(sqrt(least(1, abs(
    sin(radians(crdnt_yaxs - cnt_la) / 2) ** 2
    + cos(radians(cnt_la)) * cos(radians(crdnt_yaxs)) * sin(radians(crdnt_xaxs - cnt_lo) / 2) ** 2
))))
WHERE sttn_id IS NOT NULL
GROUP BY ALL
