-- The least id that each document reaches over links of 3-word shingles with a similarity of 0.9.
WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id,
         unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2])
                 FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
  FROM worded WHERE len(words) > 0
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
  SELECT one, other FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)
), reached AS (
  SELECT doc_id, doc_id AS found FROM documents
  UNION
  SELECT doc_id, other FROM reached JOIN links ON one = found
)
SELECT doc_id, n_shingles, min(found) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
