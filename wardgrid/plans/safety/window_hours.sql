-- Every hour of May and June 2023.
SELECT strftime(moment, '%Y%m%d') AS stdr_de, hour(moment)::INTEGER AS stdr_tm,
       (isodow(moment) - 1)::INTEGER AS day_nm, dayofyear(moment) AS day_no
FROM range(TIMESTAMP '2023-05-01', TIMESTAMP '2023-07-01', INTERVAL 1 HOUR) AS hours(moment)
