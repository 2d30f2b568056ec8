-- The ten statistics of its own cell for every labelled row.
-- Uses: labelled_statistics
SELECT stdr_de, stdr_tm, grid_id, COLUMNS('_(mean|max)$') FROM labelled_statistics
