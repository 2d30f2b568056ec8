-- Each hour's hazard plus half of that of the hours before and after.
-- Uses: report_hazard_scores
WITH shares AS (
    SELECT grid_id, strptime(stdr_de, '%Y%m%d') + to_hours(stdr_tm + step) AS moment,
           hazard_score * if(step = 0, 1, 0.5) AS share
    FROM (SELECT *, unnest([-1, 0, 1]) AS step FROM report_hazard_scores)
)
SELECT strftime(moment, '%Y%m%d') AS stdr_de, hour(moment)::INTEGER AS stdr_tm, grid_id,
       sum(share) AS hazard_score
FROM shares
WHERE month(moment) IN (5, 6)
GROUP BY ALL
