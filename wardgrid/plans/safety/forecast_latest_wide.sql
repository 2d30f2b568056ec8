-- The newest temperature and humidity side by side.
-- Uses: newest_forecasts
SELECT frcst_de AS stdr_de, left(frcst_time, 2)::INTEGER AS stdr_tm, admd_cd,
       sum(if(frcst_dta_ty = 'T1H', frcst_value, 0)) AS atp_val,
       sum(if(frcst_dta_ty = 'REH', frcst_value, 0)) AS hd_val
FROM newest_forecasts
WHERE frcst_de BETWEEN '20230501' AND '20230630' AND frcst_dta_ty IN ('T1H', 'REH')
GROUP BY ALL
