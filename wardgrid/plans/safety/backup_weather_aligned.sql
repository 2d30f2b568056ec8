-- The mean weather of earlier years on the days of 2023.
SELECT '2023' || substr(b.stdr_de, 5) AS stdr_de, tmzn::INTEGER AS stdr_tm, admd_cd,
       count(*) AS row_cnt, avg(tmp_val) AS atp_val, avg(b.hd_val) AS hd_val
FROM weather_backup b
WHERE admd_cd IS NOT NULL AND substr(b.stdr_de, 5) <> '0229'
GROUP BY ALL
