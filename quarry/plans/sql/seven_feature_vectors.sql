SELECT call_id, [CAST(age AS DOUBLE), CAST(balance AS DOUBLE), CAST(day AS DOUBLE), CAST(duration AS DOUBLE), CAST(campaign AS DOUBLE), CAST(pdays AS DOUBLE), CAST(previous AS DOUBLE)] AS features
FROM (SELECT DISTINCT * FROM marketing_calls) WHERE age IS NOT NULL AND balance IS NOT NULL AND day IS NOT NULL AND duration IS NOT NULL AND campaign IS NOT NULL AND pdays IS NOT NULL AND previous IS NOT NULL
