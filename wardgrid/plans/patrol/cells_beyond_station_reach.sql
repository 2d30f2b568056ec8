-- The numbered cells that are not known to lie within 500 m of their station.
WITH distances AS (
    SELECT left(admd_cd, 5) AS gu_cd, plbx_nm, grid_id,
           2 * 6371008.8 * asin(sqrt(
               sin(radians(la - cnt_la) / 2) ** 2
               + cos(radians(la)) * cos(radians(cnt_la)) * sin(radians(lo - cnt_lo) / 2) ** 2
           )) AS distance_m
    FROM grid_cells
    JOIN (SELECT DISTINCT admd_cd, plbx_nm FROM station_areas) USING (admd_cd)
    LEFT JOIN (SELECT plbx_nm, round(la, 6) AS la, round(lo, 6) AS lo FROM police_stations)
        USING (plbx_nm)
)
SELECT row_number() OVER (ORDER BY gu_cd, plbx_nm, grid_id) AS serial_no, *
FROM distances
WHERE distance_m > 500 OR distance_m IS NULL
