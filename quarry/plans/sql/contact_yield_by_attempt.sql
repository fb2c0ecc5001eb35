WITH d AS (SELECT DISTINCT call_id, campaign, coalesce(lower(trim(y)) = 'yes', false) AS won FROM marketing_calls),
g AS (SELECT campaign AS attempt, count(*) AS n, count(*) FILTER (won) AS n_won FROM d GROUP BY 1)
SELECT attempt, (sum(n) OVER (ORDER BY attempt DESC))::BIGINT AS n_reached, n_won,
       n_won / sum(n) OVER (ORDER BY attempt DESC) AS win_rate,
       sum(n_won) OVER (ORDER BY attempt) / nullif(sum(n_won) OVER (), 0) AS won_so_far
FROM g
