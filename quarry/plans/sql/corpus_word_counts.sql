WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(regexp_replace(value, '[^a-zA-Z ]', '', 'g')), '[^ ]+')) AS word FROM corpus_lines
)
SELECT word, count(*) AS n, count(DISTINCT doc_id) AS n_docs FROM words GROUP BY word
