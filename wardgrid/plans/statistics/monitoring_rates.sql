-- The mean monitoring rate per neighbourhood and shift.
-- Uses: hourly_rates
SELECT stdr_de, gu_cd, admd_cd, cctv_tmzn_cd, round(avg(rate), 3) AS mntr_rate
FROM hourly_rates
GROUP BY ALL
