-- The hourly monitoring rate, with a flag on a neighbourhood's four top hours above 70.
-- Uses: hourly_rates
SELECT * EXCLUDE (rate), round(rate, 3) AS mntr_rate,
       if(rate > 70 AND rank() OVER (PARTITION BY stdr_de, admd_cd ORDER BY rate DESC) < 5,
          'Y', 'N') AS cnc_mntr_tm_yn
FROM hourly_rates
