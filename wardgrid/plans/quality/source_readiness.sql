-- Per district and source, the rows that the daily jobs can use.
WITH usable AS (
    SELECT 'safety_mart' AS source_table, gu_cd FROM safety_mart WHERE stdr_de = '20230701'
    UNION ALL
    SELECT 'land_lots', sgg_cd FROM land_lots
    UNION ALL
    SELECT 'police_reports', gu_cd
    FROM police_reports
    WHERE rcp_de LIKE '____06__' OR rcp_de LIKE '____07__'
    UNION ALL
    SELECT 'floating_pop', gu_cd
    FROM floating_pop
    WHERE stdr_de[:4] BETWEEN '2019' AND '2023' AND stdr_de[5:] BETWEEN '0401' AND '0630'
    UNION ALL
    SELECT 'women_pop', gu_cd
    FROM women_pop
    WHERE stdr_de[:4] BETWEEN '2019' AND '2023' AND stdr_de[5:] BETWEEN '0519' AND '0630'
    UNION ALL
    SELECT 'station_areas', left(admd_cd, 5) FROM station_areas WHERE ptr_vhcl_co IS NOT NULL
    UNION ALL
    SELECT 'labelled_hours', left(admd_cd, 5) FROM labelled_hours
), wanted AS (
    SELECT DISTINCT left(admd_cd, 5) AS gu_cd,
           unnest(['safety_mart', 'land_lots', 'police_reports', 'floating_pop', 'women_pop',
                   'station_areas', 'labelled_hours']) AS source_table
    FROM grid_cells
)
SELECT gu_cd, source_table, count(usable.gu_cd) AS row_cnt, row_cnt > 0 AS ready
FROM wanted LEFT JOIN usable USING (gu_cd, source_table)
GROUP BY gu_cd, source_table
