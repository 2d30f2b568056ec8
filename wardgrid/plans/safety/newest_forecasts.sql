-- The newest issue of every forecast that names a neighbourhood.
SELECT frcst_de, frcst_time, frcst_dta_ty, admd_cd, frcst_value, stdr_de, stdr_time
FROM weather_forecasts
WHERE admd_cd IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY frcst_de, frcst_time, frcst_dta_ty, admd_cd
    ORDER BY stdr_de DESC, stdr_time DESC, frcst_value DESC NULLS LAST
)
