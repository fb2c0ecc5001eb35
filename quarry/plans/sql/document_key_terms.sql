WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(regexp_replace(value, '[^a-zA-Z ]', '', 'g')), '[^ ]+')) AS word FROM corpus_lines
), counts AS (
    SELECT doc_id, word, count(*) AS n FROM words GROUP BY ALL
), scored AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS n_docs,
           round(n * ln((SELECT count(DISTINCT doc_id) FROM words) / count(*) OVER (PARTITION BY word)), 6) AS score
    FROM counts
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS INTEGER) AS rank FROM scored WHERE score > 0
)
SELECT doc_id, rank, word, n, n_docs, score FROM ranked WHERE rank <= 10
