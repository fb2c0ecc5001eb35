WITH w AS (SELECT doc_id, regexp_extract_all(lower(regexp_replace(value, '[^a-zA-Z ]', '', 'g')), '[^ ]+') AS ws FROM corpus_lines WHERE value IS NOT NULL),
k AS (SELECT doc_id, ws[1:greatest(len(ws) - 5, 0)] AS kept FROM w),
l AS (SELECT doc_id, unnest(kept)[1:1] AS letter FROM k)
SELECT doc_id, letter, count(*) AS n FROM l GROUP BY ALL
