WITH l AS (
    SELECT line_id,
           CASE WHEN ends_with(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS v
    FROM bank_lines
), s AS (
    SELECT line_id, v, list_transform(string_split(v, ';'),
                                      lambda x: nullif(trim(replace(x, '"', ''), ' '), '')) AS f
    FROM l
), p AS (
    SELECT * FROM s
    WHERE v IS NOT NULL AND trim(v, ' ') <> '' AND coalesce(f[1] <> 'age', true)
)
SELECT line_id,
       CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS age,
       f[2] AS job, f[3] AS marital, f[4] AS education, f[5] AS credit_default,
       CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS balance,
       f[7] AS housing, f[8] AS loan, f[9] AS contact,
       CASE WHEN regexp_full_match(f[10], '-?[0-9]+') THEN TRY_CAST(f[10] AS INTEGER) END AS day,
       f[11] AS month,
       CASE WHEN regexp_full_match(f[12], '-?[0-9]+') THEN TRY_CAST(f[12] AS INTEGER) END AS duration,
       CASE WHEN regexp_full_match(f[13], '-?[0-9]+') THEN TRY_CAST(f[13] AS INTEGER) END AS campaign,
       CASE WHEN regexp_full_match(f[14], '-?[0-9]+') THEN TRY_CAST(f[14] AS INTEGER) END AS pdays,
       CASE WHEN regexp_full_match(f[15], '-?[0-9]+') THEN TRY_CAST(f[15] AS INTEGER) END AS previous,
       f[16] AS poutcome, f[17] AS y
FROM p
