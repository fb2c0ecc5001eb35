SELECT lower(trim(job)) AS job, count(*) AS n_calls, min(balance) AS min_balance,
       max(balance) AS max_balance, avg(balance) AS avg_balance
FROM (SELECT DISTINCT * FROM marketing_calls) GROUP BY 1
