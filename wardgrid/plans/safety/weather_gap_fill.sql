-- The forecast, else earlier years, else a line between the same hours of other days.
-- Uses: window_hours, forecast_latest_wide, backup_weather_aligned
WITH offered AS (
    SELECT stdr_de, stdr_tm, admd_cd, day_no, unnest(['atp', 'hd']) AS measure,
           unnest([f.atp_val, f.hd_val]) AS forecast, unnest([b.atp_val, b.hd_val]) AS backup
    FROM (SELECT DISTINCT admd_cd FROM grid_cells)
    JOIN window_hours ON true
    LEFT JOIN forecast_latest_wide f USING (stdr_de, stdr_tm, admd_cd)
    LEFT JOIN backup_weather_aligned b USING (stdr_de, stdr_tm, admd_cd)
), known AS (
    SELECT *, coalesce(forecast, backup) AS value,
           if(value IS NULL, NULL, {'day_no': day_no, 'value': value}) AS point
    FROM offered
), framed AS (
    SELECT *, max(point) OVER (series ORDER BY day_no) AS a,
           min(point) OVER (series ORDER BY day_no DESC) AS b
    FROM known
    WINDOW series AS (PARTITION BY admd_cd, stdr_tm, measure)
), filled AS (
    SELECT stdr_de, stdr_tm, admd_cd, measure,
           CASE WHEN forecast IS NOT NULL THEN 'forecast' WHEN backup IS NOT NULL THEN 'backup'
                WHEN a IS NULL THEN 'missing' WHEN b IS NULL THEN 'carried'
                ELSE 'interpolated' END AS origin,
           if(origin = 'interpolated',
              a.value + (b.value - a.value) * (day_no - a.day_no) / (b.day_no - a.day_no),
              a.value) AS amount
    FROM framed
)
SELECT stdr_de, stdr_tm, admd_cd,
       max(amount) FILTER (measure = 'atp') AS atp_val,
       max(amount) FILTER (measure = 'hd') AS hd_val,
       max(origin) FILTER (measure = 'atp') AS atp_source,
       max(origin) FILTER (measure = 'hd') AS hd_source
FROM filled
GROUP BY ALL
