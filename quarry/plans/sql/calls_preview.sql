SELECT CAST(row_number() OVER (ORDER BY call_id) AS INTEGER) AS pos, call_id, age, job, balance
FROM (SELECT DISTINCT * FROM marketing_calls) ORDER BY call_id LIMIT 20
