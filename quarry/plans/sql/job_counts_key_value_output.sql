SELECT lower(trim(job)) AS key, CAST(count(*) AS VARCHAR) AS value,
       lower(trim(job)) || chr(9) || CAST(count(*) AS VARCHAR) AS line
FROM (SELECT DISTINCT * FROM marketing_calls) WHERE job IS NOT NULL GROUP BY 1
