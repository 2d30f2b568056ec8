-- The year that stands in for each district and window.
-- Uses: window_rows
SELECT gu_cd, window_name, 2023 - data_year AS year_offset, data_year || first_day AS start_de,
       data_year || last_day AS end_de, count(stdr_de) AS row_cnt
FROM (
    SELECT DISTINCT left(admd_cd, 5) AS gu_cd,
           unnest(['women_labels', 'women_history', 'women_scoring', 'flow_camera', 'flow_patrol'])
               AS window_name
    FROM grid_cells
)
LEFT JOIN window_rows USING (gu_cd, window_name)
GROUP BY ALL
