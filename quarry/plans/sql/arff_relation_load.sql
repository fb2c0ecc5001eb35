WITH l AS (
    SELECT file_id, line_no, trim(value) AS t FROM arff_lines
    WHERE value IS NOT NULL AND trim(value) <> '' AND NOT starts_with(trim(value), '%')
), heads AS (
    SELECT file_id,
           min(line_no) FILTER (WHERE regexp_matches(lower(t), '^@data\b')) AS data_at,
           arg_min(t, line_no) FILTER (WHERE regexp_matches(lower(t), '^@relation\b')) AS rel
    FROM l GROUP BY file_id
), attrs AS (
    SELECT l.file_id, l.line_no,
           regexp_extract(t, '(?i)^@attribute\s+(''[^'']*''|\S+)\s*(.*)$', 1) AS raw_name,
           trim(regexp_extract(t, '(?i)^@attribute\s+(''[^'']*''|\S+)\s*(.*)$', 2)) AS typ
    FROM l JOIN heads h USING (file_id)
    WHERE regexp_matches(lower(t), '^@attribute\b') AND (h.data_at IS NULL OR l.line_no < h.data_at)
), schema AS (
    SELECT a.file_id,
           trim(regexp_extract(h.rel, '(?i)^@relation\s+(.*)$', 1), '''') AS relation_raw,
           CAST(row_number() OVER (PARTITION BY a.file_id ORDER BY a.line_no) AS INTEGER) AS attr_pos,
           CASE WHEN length(raw_name) >= 2 AND starts_with(raw_name, '''') AND ends_with(raw_name, '''')
                THEN raw_name[2:length(raw_name) - 1] ELSE raw_name END AS attribute,
           lower(typ) IN ('numeric', 'real', 'integer') AS is_numeric,
           CASE WHEN starts_with(typ, '{') AND ends_with(typ, '}') THEN
               list_transform(string_split(typ[2:length(typ) - 1], ','),
                   lambda x: CASE WHEN length(trim(x)) >= 2 AND starts_with(trim(x), '''') AND ends_with(trim(x), '''')
                                  THEN trim(x)[2:length(trim(x)) - 1] ELSE trim(x) END) END AS domain
    FROM attrs a JOIN heads h USING (file_id)
)
, data AS (
    SELECT l.file_id, l.line_no, list_transform(string_split(l.t, ','),
               lambda x: CASE WHEN length(trim(x)) >= 2 AND starts_with(trim(x), '''') AND ends_with(trim(x), '''')
                              THEN trim(x)[2:length(trim(x)) - 1] ELSE trim(x) END) AS fs
    FROM l JOIN heads h USING (file_id) WHERE l.line_no > h.data_at
), n AS (SELECT file_id, count(*) AS n_attrs FROM schema GROUP BY file_id)
SELECT d.file_id, d.line_no, s.attr_pos, s.attribute, nullif(d.fs[s.attr_pos], '?') AS value,
       CASE WHEN s.is_numeric THEN TRY_CAST(nullif(d.fs[s.attr_pos], '?') AS DOUBLE) END AS num_value
FROM data d JOIN n USING (file_id) JOIN schema s ON s.file_id = d.file_id
WHERE len(d.fs) = n.n_attrs
