WITH d AS (SELECT DISTINCT * FROM marketing_calls),
s AS (SELECT min(age)::DOUBLE AS alo, max(age)::DOUBLE AS ahi, min(balance)::DOUBLE AS blo, max(balance)::DOUBLE AS bhi FROM d)
SELECT call_id,
  CASE WHEN age IS NULL THEN NULL ELSE CAST(
    (age > alo + (1 * (ahi - alo)) / 3)::INT + (age > alo + (2 * (ahi - alo)) / 3)::INT AS INTEGER) END AS age_bin,
  CASE WHEN balance IS NULL THEN NULL ELSE CAST(
    (balance > blo + (1 * (bhi - blo)) / 5)::INT + (balance > blo + (2 * (bhi - blo)) / 5)::INT
    + (balance > blo + (3 * (bhi - blo)) / 5)::INT + (balance > blo + (4 * (bhi - blo)) / 5)::INT AS INTEGER) END AS balance_bin
FROM d, s
