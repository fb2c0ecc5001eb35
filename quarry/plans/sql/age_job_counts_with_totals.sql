WITH l AS (
    SELECT line_id, CASE WHEN ends_with(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS v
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
), calls AS (
    SELECT TRY_CAST(f[1] AS INTEGER) AS age, f[2] AS job FROM s
    WHERE NOT (v IS NULL OR trim(v, ' ') = '') AND coalesce(f[1] <> 'age', true) AND len(f) = 17
      AND list_bool_and(list_transform([f[1], f[6], f[10], f[12], f[13], f[14], f[15]],
              lambda x: x IS NULL OR (regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL)))
), g AS (
    SELECT age, job, grouping(job) = 1 AS is_total, count(*) AS n
    FROM calls WHERE age IS NOT NULL AND job IS NOT NULL
    GROUP BY GROUPING SETS ((age, job), (age))
)
SELECT row_number() OVER (ORDER BY age, is_total DESC, job COLLATE "C") AS pos, age, job, is_total, n FROM g
