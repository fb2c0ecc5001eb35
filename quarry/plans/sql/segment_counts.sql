SELECT lower(trim(marital)) AS marital, count(*) AS n
FROM (SELECT DISTINCT * FROM marketing_calls)
WHERE lower(trim(marital)) = 'single'
   OR (lower(trim(marital)) = 'married' AND education IS NOT NULL AND lower(trim(education)) <> 'unknown')
GROUP BY 1
