-- Every labelled row with the statistics of its cell, and its half of the district's days.
WITH dated AS (
    SELECT *, left(admd_cd, 5) AS gu_cd, strptime(stdr_de, '%Y%m%d')::DATE AS day
    FROM labelled_hours
)
SELECT *,
       day - min(day) OVER district >= (max(day) OVER district - min(day) OVER district) // 2
           AS is_later,
       avg(hazard_score) OVER (PARTITION BY grid_id, stdr_tm) AS tm_hazard_mean,
       avg(hazard_score) OVER (PARTITION BY grid_id, day_nm) AS day_hazard_mean,
       if(hd_val IS NULL, NULL, avg(hazard_score) OVER (PARTITION BY grid_id, hd_val))
           AS hd_hazard_mean,
       if(atp_val IS NULL, NULL, avg(hazard_score) OVER (PARTITION BY grid_id, atp_val))
           AS apt_hazard_mean,
       avg(hazard_score) OVER (PARTITION BY grid_id) AS grid_hazard_mean,
       avg(weak_score) OVER (PARTITION BY grid_id, stdr_tm) AS tm_weak_mean,
       avg(weak_score) OVER (PARTITION BY grid_id, day_nm) AS day_weak_mean,
       avg(weak_score) OVER (PARTITION BY grid_id) AS grid_weak_mean,
       max(weak_score) OVER (PARTITION BY grid_id) AS grid_weak_max
FROM dated
WINDOW district AS (PARTITION BY gu_cd)
