WITH w AS (SELECT regexp_extract_all(lower(regexp_replace(value, '[^a-zA-Z ]', '', 'g')), '[^ ]+') AS ws FROM corpus_lines WHERE value IS NOT NULL),
k AS (SELECT ws AS kept FROM w),
l AS (SELECT unnest(kept)[1:1] AS letter FROM k)
SELECT letter, count(*) AS n FROM l GROUP BY ALL
