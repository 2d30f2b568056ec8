-- The numbers of rows and nulls for every column of every source table.
WITH filled AS (
    SELECT 'grid_cells' AS table_name, count(*) AS row_cnt, count(COLUMNS(*))
    FROM grid_cells
    UNION ALL BY NAME
    SELECT 'police_reports' AS table_name, count(*) AS row_cnt, count(COLUMNS(*))
    FROM police_reports
    UNION ALL BY NAME
    SELECT 'weather_forecasts' AS table_name, count(*) AS row_cnt, count(COLUMNS(*))
    FROM weather_forecasts
    UNION ALL BY NAME
    SELECT 'weather_backup' AS table_name, count(*) AS row_cnt, count(COLUMNS(*))
    FROM weather_backup
    UNION ALL BY NAME
    SELECT 'floating_pop' AS table_name, count(*) AS row_cnt, count(COLUMNS(*))
    FROM floating_pop
    UNION ALL BY NAME
    SELECT 'women_pop' AS table_name, count(*) AS row_cnt, count(COLUMNS(*))
    FROM women_pop
    UNION ALL BY NAME
    SELECT 'bus_stops' AS table_name, count(*) AS row_cnt, count(COLUMNS(*))
    FROM bus_stops
    UNION ALL BY NAME
    SELECT 'land_lots' AS table_name, count(*) AS row_cnt, count(COLUMNS(*))
    FROM land_lots
    UNION ALL BY NAME
    SELECT 'station_areas' AS table_name, count(*) AS row_cnt, count(COLUMNS(*))
    FROM station_areas
    UNION ALL BY NAME
    SELECT 'police_stations' AS table_name, count(*) AS row_cnt, count(COLUMNS(*))
    FROM police_stations
    UNION ALL BY NAME
    SELECT 'safety_mart' AS table_name, count(*) AS row_cnt, count(COLUMNS(*))
    FROM safety_mart
    UNION ALL BY NAME
    SELECT 'labelled_hours' AS table_name, count(*) AS row_cnt, count(COLUMNS(*))
    FROM labelled_hours
)
SELECT table_name, column_name, row_cnt, row_cnt - filled_cnt AS null_cnt,
       null_cnt / nullif(row_cnt, 0) AS null_share
FROM (
    UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_cnt))
    INTO NAME column_name VALUE filled_cnt
)
