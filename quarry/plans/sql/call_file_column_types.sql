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
), filled AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) AS k FROM c WHERE status <> 'blank'
), headers AS (
    SELECT file_name, unnest(f) AS column_name, unnest(range(1, len(f) + 1)) AS pos FROM filled WHERE k = 1
), cells AS (
    SELECT file_name, unnest(f) AS x, unnest(range(1, len(f) + 1)) AS pos FROM filled WHERE k > 1
), found AS (
    SELECT file_name, pos, count(x) AS n_values, count(*) FILTER (regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?')) AS n_numbers,
           bool_and(regexp_full_match(x, '-?[0-9]+')) AS whole, bool_and(TRY_CAST(x AS INTEGER) IS NOT NULL) FILTER (x IS NOT NULL) AS short,
           bool_and(TRY_CAST(x AS BIGINT) IS NOT NULL) FILTER (x IS NOT NULL) AS long
    FROM cells GROUP BY ALL
)
SELECT file_name, pos::INTEGER AS pos, column_name,
       CASE WHEN coalesce(n_values, 0) = 0 OR n_numbers < n_values THEN 'string' WHEN whole AND short THEN 'int'
            WHEN whole AND long THEN 'bigint' ELSE 'double' END AS type,
       coalesce(n_values, 0) AS n_values, coalesce(n_numbers, 0) AS n_numbers
FROM headers LEFT JOIN found USING (file_name, pos)
