WITH d AS (
    SELECT doc_id, text, regexp_split_to_array(text, '\r\n|\r|\n') AS parts FROM documents
    WHERE text IS NOT NULL AND text <> ''
), dk AS (
    SELECT doc_id, CASE WHEN regexp_matches(text, '(\r\n|\r|\n)$') THEN parts[1:len(parts) - 1] ELSE parts END AS ls
    FROM d
), lines AS (
    SELECT doc_id, CAST(i AS INTEGER) AS line_no, ls[i] AS value FROM dk, range(1, len(ls) + 1) r(i)
),
w AS (SELECT regexp_extract_all(lower(regexp_replace(value, '[^a-zA-Z ]', '', 'g')), '[^ ]+') AS ws FROM lines WHERE value IS NOT NULL),
k AS (SELECT ws[1:greatest(len(ws) - 5, 0)] AS kept FROM w),
l AS (SELECT unnest(kept)[1:1] AS letter FROM k)
SELECT letter, count(*) AS n FROM l GROUP BY ALL
