-- Each district's population rows of each window, in the latest year that has any.
WITH windows(window_name, feed, first_day, last_day) AS (
    VALUES ('women_labels', 'women', '0601', '0630'), ('women_history', 'women', '0501', '0531'),
           ('women_scoring', 'women', '0519', '0630'), ('flow_camera', 'flow', '0401', '0630'),
           ('flow_patrol', 'flow', '0501', '0630')
), feeds AS (
    SELECT 'flow' AS feed, stdr_de, stdr_tm, grid_id, gu_cd, fpop_co AS people FROM floating_pop
    UNION ALL
    SELECT 'women', stdr_de, stdr_tm, grid_id, gu_cd, pcel_tmzn_fml_co FROM women_pop
)
SELECT *, left(stdr_de, 4)::INTEGER AS data_year, isodow(strptime(stdr_de, '%Y%m%d')) - 1 AS day_nm
FROM feeds JOIN windows USING (feed)
WHERE gu_cd IS NOT NULL
  AND substr(stdr_de, 5) BETWEEN first_day AND last_day
  AND data_year BETWEEN 2019 AND 2023
QUALIFY data_year = max(data_year) OVER (PARTITION BY window_name, gu_cd)
