WITH d AS (SELECT DISTINCT call_id, age, balance FROM marketing_calls
                WHERE age IS NOT NULL AND balance IS NOT NULL),
w AS (SELECT *, max(balance) OVER (PARTITION BY age ORDER BY call_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pmax,
             min(balance) OVER (PARTITION BY age ORDER BY call_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pmin
      FROM d),
k AS (SELECT *, (pmax IS NULL OR balance > pmax OR balance < pmin) AS counted FROM w)
SELECT age, max(balance) AS max_balance, min(balance) AS min_balance,
       count(*) FILTER (WHERE counted) AS n_counted,
       CAST(trunc(sum(balance) FILTER (WHERE counted)::HUGEINT / count(*) FILTER (WHERE counted)) AS BIGINT) AS avg_balance
FROM k GROUP BY age
