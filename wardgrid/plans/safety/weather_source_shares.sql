-- The share of each district's hours whose weather came from each source.
-- Uses: weather_gap_fill
SELECT gu_cd, measure, source, count(*) AS hour_cnt,
       count(*) / sum(count(*)) OVER (PARTITION BY gu_cd, measure) AS hour_share
FROM (
    SELECT left(admd_cd, 5) AS gu_cd, unnest(['temperature', 'humidity']) AS measure,
           unnest([atp_source, hd_source]) AS source
    FROM weather_gap_fill
)
GROUP BY gu_cd, measure, source
