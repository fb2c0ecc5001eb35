WITH calls AS (
  SELECT DISTINCT ON (call_id) * FROM marketing_calls
), cells AS (
  SELECT lower(trim(y)) = 'yes' AS yes, unnest([
    {'c': 'job', 'v': job}, {'c': 'marital', 'v': marital}, {'c': 'education', 'v': education},
    {'c': 'credit_default', 'v': credit_default}, {'c': 'housing', 'v': housing}, {'c': 'loan', 'v': loan},
    {'c': 'contact', 'v': contact}, {'c': 'month', 'v': month}, {'c': 'poutcome', 'v': poutcome}]) AS cell
  FROM calls
), base AS (
  SELECT avg(CASE WHEN lower(trim(y)) = 'yes' THEN 1.0 ELSE 0.0 END) AS share FROM calls
)
SELECT cell.c AS column_name, lower(trim(cell.v)) AS value, count(*) AS n_calls, count(*) FILTER (yes) AS n_subscribed,
  count(*) FILTER (yes) / count(*) AS rate,
  CASE WHEN any_value(share) > 0 THEN count(*) FILTER (yes) / count(*) / any_value(share) END AS lift
FROM cells, base GROUP BY 1, 2
