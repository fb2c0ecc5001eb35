WITH l AS (
    SELECT line_id, file_name, line_no, value, arrived_at,
           CASE WHEN ends_with(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS v
    FROM bank_lines
), s AS (
    SELECT *,
           list_transform(
               string_split(
                   array_to_string(list_transform(string_split(v, '"'),
                       lambda seg, i: CASE WHEN i % 2 = 1 THEN replace(seg, ';', chr(1)) ELSE seg END), '"'),
                   chr(1)),
               lambda x: nullif(CASE WHEN length(trim(x, ' ')) >= 2 AND starts_with(trim(x, ' '), '"')
                                          AND ends_with(trim(x, ' '), '"')
                                     THEN trim(x, ' ')[2:length(trim(x, ' ')) - 1]
                                     ELSE trim(x, ' ') END, '')) AS f
    FROM l
), c AS (
    SELECT *,
           CASE WHEN v IS NULL OR trim(v, ' ') = '' THEN 'blank'
                WHEN f[1] = 'age' THEN 'header'
                WHEN len(f) = 17
                     AND list_bool_and(list_transform([f[1], f[6], f[10], f[12], f[13], f[14], f[15]],
                         lambda x: x IS NULL OR (regexp_full_match(x, '-?[0-9]+')
                                                 AND TRY_CAST(x AS INTEGER) IS NOT NULL)))
                     THEN 'valid'
                ELSE 'rejected' END AS status
    FROM s
), files AS (
    SELECT file_name, row_number() OVER (ORDER BY min(arrived_at), file_name) AS place FROM bank_lines GROUP BY file_name
), cells AS (
    SELECT place, file_name, unnest(['job', 'marital', 'education', 'credit_default', 'housing', 'loan', 'contact', 'month', 'poutcome', 'y']) AS column_name,
           unnest(list_transform([f[2], f[3], f[4], f[5], f[7], f[8], f[9], f[11], f[16], f[17]], lambda x: lower(trim(x)))) AS value
    FROM c JOIN files USING (file_name) WHERE status = 'valid'
), pairs AS (
    SELECT a.place, a.file_name, a.column_name, b.value, count(*) FILTER (b.place = a.place) AS n, count(*) FILTER (b.place < a.place) AS before
    FROM (SELECT DISTINCT place, file_name, column_name FROM cells) a JOIN cells b ON a.column_name = b.column_name AND b.place <= a.place
    GROUP BY ALL
), totals AS (
    SELECT *, sum(n) OVER w AS n_rows, sum(before) OVER w AS n_before FROM pairs WINDOW w AS (PARTITION BY place, column_name)
)
SELECT file_name, column_name, CAST(any_value(n_rows) AS BIGINT) AS n_rows, CAST(any_value(n_before) AS BIGINT) AS n_before,
       CASE WHEN any_value(n_before) > 0 THEN sum(abs(n / n_rows - before / n_before)) / 2 END AS drift
FROM totals GROUP BY file_name, column_name
