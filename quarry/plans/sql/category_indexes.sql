WITH d AS (SELECT DISTINCT * FROM marketing_calls), cells AS (
SELECT 'job' AS column_name, lower(trim(job)) AS value FROM d WHERE job IS NOT NULL
UNION ALL
SELECT 'marital' AS column_name, lower(trim(marital)) AS value FROM d WHERE marital IS NOT NULL
UNION ALL
SELECT 'education' AS column_name, lower(trim(education)) AS value FROM d WHERE education IS NOT NULL
UNION ALL
SELECT 'credit_default' AS column_name, lower(trim(credit_default)) AS value FROM d WHERE credit_default IS NOT NULL
UNION ALL
SELECT 'housing' AS column_name, lower(trim(housing)) AS value FROM d WHERE housing IS NOT NULL
UNION ALL
SELECT 'loan' AS column_name, lower(trim(loan)) AS value FROM d WHERE loan IS NOT NULL
UNION ALL
SELECT 'contact' AS column_name, lower(trim(contact)) AS value FROM d WHERE contact IS NOT NULL
UNION ALL
SELECT 'month' AS column_name, lower(trim(month)) AS value FROM d WHERE month IS NOT NULL
UNION ALL
SELECT 'poutcome' AS column_name, lower(trim(poutcome)) AS value FROM d WHERE poutcome IS NOT NULL
UNION ALL
SELECT 'y' AS column_name, lower(trim(y)) AS value FROM d WHERE y IS NOT NULL
), counts AS (SELECT column_name, value, count(*) AS n FROM cells GROUP BY 1, 2)
SELECT column_name, value, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "C") - 1 AS INTEGER) AS idx
FROM counts
