SELECT call_id, age, job, marital, education, credit_default, balance, housing, loan, contact, month, y
FROM marketing_calls
