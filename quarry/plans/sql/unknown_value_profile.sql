WITH d AS (SELECT DISTINCT * FROM marketing_calls)
SELECT 'job' AS column_name, count(*) FILTER (WHERE lower(trim(job)) = 'unknown') AS unknown_count, count(*) FILTER (WHERE job IS NULL) AS null_count, count(*) AS n_calls FROM d
UNION ALL
SELECT 'marital' AS column_name, count(*) FILTER (WHERE lower(trim(marital)) = 'unknown') AS unknown_count, count(*) FILTER (WHERE marital IS NULL) AS null_count, count(*) AS n_calls FROM d
UNION ALL
SELECT 'education' AS column_name, count(*) FILTER (WHERE lower(trim(education)) = 'unknown') AS unknown_count, count(*) FILTER (WHERE education IS NULL) AS null_count, count(*) AS n_calls FROM d
UNION ALL
SELECT 'credit_default' AS column_name, count(*) FILTER (WHERE lower(trim(credit_default)) = 'unknown') AS unknown_count, count(*) FILTER (WHERE credit_default IS NULL) AS null_count, count(*) AS n_calls FROM d
UNION ALL
SELECT 'housing' AS column_name, count(*) FILTER (WHERE lower(trim(housing)) = 'unknown') AS unknown_count, count(*) FILTER (WHERE housing IS NULL) AS null_count, count(*) AS n_calls FROM d
UNION ALL
SELECT 'loan' AS column_name, count(*) FILTER (WHERE lower(trim(loan)) = 'unknown') AS unknown_count, count(*) FILTER (WHERE loan IS NULL) AS null_count, count(*) AS n_calls FROM d
UNION ALL
SELECT 'contact' AS column_name, count(*) FILTER (WHERE lower(trim(contact)) = 'unknown') AS unknown_count, count(*) FILTER (WHERE contact IS NULL) AS null_count, count(*) AS n_calls FROM d
UNION ALL
SELECT 'month' AS column_name, count(*) FILTER (WHERE lower(trim(month)) = 'unknown') AS unknown_count, count(*) FILTER (WHERE month IS NULL) AS null_count, count(*) AS n_calls FROM d
UNION ALL
SELECT 'poutcome' AS column_name, count(*) FILTER (WHERE lower(trim(poutcome)) = 'unknown') AS unknown_count, count(*) FILTER (WHERE poutcome IS NULL) AS null_count, count(*) AS n_calls FROM d
UNION ALL
SELECT 'y' AS column_name, count(*) FILTER (WHERE lower(trim(y)) = 'unknown') AS unknown_count, count(*) FILTER (WHERE y IS NULL) AS null_count, count(*) AS n_calls FROM d
