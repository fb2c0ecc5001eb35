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
), calls AS (
    SELECT line_id, file_name,
           CAST(f[1] AS INTEGER) AS age, f[2] AS job, f[3] AS marital, f[4] AS education,
           f[5] AS credit_default, CAST(f[6] AS INTEGER) AS balance, f[7] AS housing, f[8] AS loan,
           f[9] AS contact, CAST(f[10] AS INTEGER) AS day, f[11] AS month,
           CAST(f[12] AS INTEGER) AS duration, CAST(f[13] AS INTEGER) AS campaign,
           CAST(f[14] AS INTEGER) AS pdays, CAST(f[15] AS INTEGER) AS previous,
           f[16] AS poutcome, f[17] AS y
    FROM c WHERE status = 'valid'
)
SELECT age, max(balance) AS max_balance, min(balance) AS min_balance,
       CAST(trunc(sum(balance)::HUGEINT / count(*)) AS BIGINT) AS avg_balance,
       count(*) AS n_rows,
       format('Age = {} , MaxBalance =  {} , MinBalance = {} , AvgBalance = {}',
              age, max(balance), min(balance), CAST(trunc(sum(balance)::HUGEINT / count(*)) AS BIGINT)) AS line
FROM calls WHERE age IS NOT NULL AND balance IS NOT NULL
GROUP BY age
