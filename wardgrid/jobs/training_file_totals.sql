-- Control totals of the labelled hours per district and day.
SELECT left(admd_cd, 5) AS gu_cd, stdr_de, count(*) AS row_cnt, count(DISTINCT grid_id) AS cell_cnt,
       count(*) FILTER (hazard_score > 0) AS positive_cnt,
       count(*) - count(atp_val) AS atp_nulls, count(*) - count(hd_val) AS hd_nulls,
       sum(hazard_score) AS hazard_sum, sum(weak_score) AS weak_sum
FROM labelled_hours
GROUP BY ALL
