-- The share of women in each cell-hour that both feeds have counted.
SELECT *, women / nullif(people, 0) AS women_share
FROM (SELECT stdr_de, stdr_tm, grid_id, avg(fpop_co) AS people FROM floating_pop GROUP BY ALL)
JOIN (SELECT stdr_de, stdr_tm, grid_id, avg(pcel_tmzn_fml_co) AS women FROM women_pop GROUP BY ALL)
    USING (stdr_de, stdr_tm, grid_id)
WHERE people IS NOT NULL AND women IS NOT NULL
