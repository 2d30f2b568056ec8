-- Each district's pairs of calls by ring and hours apart, from listing every pair.
-- Uses: timed_reports
WITH calls AS (
    SELECT *, row_number() OVER (ORDER BY rcp_no, row_no, clm_no, hour_no) AS call_no
    FROM (
        SELECT DISTINCT gu_cd, rcp_no, row_no::INT AS row_no, clm_no::INT AS clm_no,
               epoch(call_time)::BIGINT // 3600 AS hour_no
        FROM timed_reports JOIN grid_cells USING (mtr_no)
        WHERE gu_cd = left(grid_cells.admd_cd, 5)
    )
), pairs AS (
    SELECT gu_cd,
           least(greatest(abs(a.row_no - b.row_no), abs(a.clm_no - b.clm_no)), 4) AS ring,
           least(abs(a.hour_no - b.hour_no), 3) AS hour_gap,
           count(*) AS pair_cnt
    FROM calls a JOIN calls b USING (gu_cd)
    WHERE a.call_no < b.call_no
    GROUP BY ALL
), complete AS (
    SELECT gu_cd, ring::INT AS ring, hour_gap::INT AS hour_gap, coalesce(pair_cnt, 0) AS pair_cnt
    FROM (SELECT DISTINCT gu_cd FROM pairs)
    CROSS JOIN range(5) rings(ring)
    CROSS JOIN range(4) gaps(hour_gap)
    LEFT JOIN pairs USING (gu_cd, ring, hour_gap)
)
SELECT *,
       sum(pair_cnt) OVER (PARTITION BY gu_cd, ring)
           * sum(pair_cnt) OVER (PARTITION BY gu_cd, hour_gap)
           / sum(pair_cnt) OVER (PARTITION BY gu_cd) AS expected_cnt,
       pair_cnt / nullif(expected_cnt, 0) AS pair_ratio
FROM complete
