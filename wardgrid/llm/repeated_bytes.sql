-- Each document without the bytes in strings of 100 that also start earlier in the corpus.
WITH spelled AS (
  SELECT doc_id, hex(encode(text)) AS digits, unnest(range(strlen(text))) AS place FROM documents
), windows AS (
  SELECT doc_id, place, substr(digits, 2 * place + 1, 200) AS ahead FROM spelled
), judged AS (
  SELECT doc_id, place, ahead[:2] AS byte,
         len(ahead) = 200 AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS repeated
  FROM windows
), covered AS (
  SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS removed FROM judged
), runs AS (
  SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
