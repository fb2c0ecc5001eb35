SELECT call_id, age, job, marital, education, credit_default, balance, housing, loan, contact,
       day, month, duration, campaign, pdays, previous, poutcome, y, count(*) AS n_copies
FROM marketing_calls
GROUP BY ALL
