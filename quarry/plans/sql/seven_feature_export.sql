SELECT call_id, '[' || CAST(age AS VARCHAR) || '.0' || ',' || CAST(balance AS VARCHAR) || '.0' || ',' || CAST(day AS VARCHAR) || '.0' || ',' || CAST(duration AS VARCHAR) || '.0' || ',' || CAST(campaign AS VARCHAR) || '.0' || ',' || CAST(pdays AS VARCHAR) || '.0' || ',' || CAST(previous AS VARCHAR) || '.0' || ']' AS line
FROM (SELECT DISTINCT * FROM marketing_calls) WHERE age IS NOT NULL AND balance IS NOT NULL AND day IS NOT NULL AND duration IS NOT NULL AND campaign IS NOT NULL AND pdays IS NOT NULL AND previous IS NOT NULL
