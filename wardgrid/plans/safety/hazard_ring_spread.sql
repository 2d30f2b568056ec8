-- Each cell's hazard plus what it receives from two rings of its district, open to the south.
-- Uses: hazard_time_spread
WITH neighbours AS (
    SELECT g.grid_id AS giver, r.grid_id AS receiver,
           r.row_no - g.row_no AS east, r.clm_no - g.clm_no AS north,
           greatest(abs(east), abs(north)) AS ring
    FROM grid_cells g
    JOIN grid_cells r ON left(g.admd_cd, 5) = left(r.admd_cd, 5)
     AND abs(r.row_no - g.row_no) <= 2 AND abs(r.clm_no - g.clm_no) <= 2
)
SELECT stdr_de, stdr_tm, receiver AS grid_id, sum(hazard_score * (1 - 0.3 * ring)) AS hazard_score
FROM hazard_time_spread JOIN neighbours ON grid_id = giver
WHERE NOT (north = -ring AND abs(east) < ring)
GROUP BY ALL
