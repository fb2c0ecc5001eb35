WITH d AS (SELECT DISTINCT * FROM marketing_calls),
age_vals AS (SELECT age AS v, count(*) AS c FROM d WHERE age IS NOT NULL GROUP BY 1),
age_cum AS (SELECT v, sum(c) OVER (ORDER BY v) - c AS a, sum(c) OVER (ORDER BY v) AS b FROM age_vals),
age_n AS (SELECT coalesce(sum(c), 0) AS n FROM age_vals),
age_c1 AS (SELECT min(v) AS cut FROM age_cum, age_n
             WHERE v > (SELECT min(v) FROM age_cum) AND 3 * (a + b) > 2 * (3 * 0 + n)),
age_a1 AS (SELECT max(a) AS c0 FROM age_cum WHERE v = (SELECT cut FROM age_c1)),
age_c2 AS (SELECT min(v) AS cut FROM age_cum, age_n, age_a1
             WHERE v > (SELECT cut FROM age_c1) AND 2 * (a + b) > 2 * (2 * c0 + (n - c0))),
age_bins AS (SELECT (SELECT cut FROM age_c1) AS cut1, (SELECT cut FROM age_c2) AS cut2),
balance_vals AS (SELECT balance AS v, count(*) AS c FROM d WHERE balance IS NOT NULL GROUP BY 1),
balance_cum AS (SELECT v, sum(c) OVER (ORDER BY v) - c AS a, sum(c) OVER (ORDER BY v) AS b FROM balance_vals),
balance_n AS (SELECT coalesce(sum(c), 0) AS n FROM balance_vals),
balance_c1 AS (SELECT min(v) AS cut FROM balance_cum, balance_n
             WHERE v > (SELECT min(v) FROM balance_cum) AND 3 * (a + b) > 2 * (3 * 0 + n)),
balance_a1 AS (SELECT max(a) AS c0 FROM balance_cum WHERE v = (SELECT cut FROM balance_c1)),
balance_c2 AS (SELECT min(v) AS cut FROM balance_cum, balance_n, balance_a1
             WHERE v > (SELECT cut FROM balance_c1) AND 2 * (a + b) > 2 * (2 * c0 + (n - c0))),
balance_bins AS (SELECT (SELECT cut FROM balance_c1) AS cut1, (SELECT cut FROM balance_c2) AS cut2),
binned AS (
    SELECT d.*, CASE WHEN d.age IS NULL THEN NULL ELSE CAST(coalesce(d.age >= age_bins.cut1, false)::INT + coalesce(d.age >= age_bins.cut2, false)::INT AS INTEGER) END AS age_bin, CASE WHEN d.balance IS NULL THEN NULL ELSE CAST(coalesce(d.balance >= balance_bins.cut1, false)::INT + coalesce(d.balance >= balance_bins.cut2, false)::INT AS INTEGER) END AS balance_bin
    FROM d, age_bins, balance_bins
),
baskets AS (
    SELECT call_id, ['age=' || CAST(age_bin AS VARCHAR), 'job=' || lower(trim(job)), 'marital=' || lower(trim(marital)), 'education=' || lower(trim(education)), 'credit_default=' || lower(trim(credit_default)), 'balance=' || CAST(balance_bin AS VARCHAR), 'housing=' || lower(trim(housing)), 'loan=' || lower(trim(loan)), 'y=' || lower(trim(y))] AS cells,
           list_filter(['age=' || CAST(age_bin AS VARCHAR), 'job=' || lower(trim(job)), 'marital=' || lower(trim(marital)), 'education=' || lower(trim(education)), 'credit_default=' || lower(trim(credit_default)), 'balance=' || CAST(balance_bin AS VARCHAR), 'housing=' || lower(trim(housing)), 'loan=' || lower(trim(loan)), 'y=' || lower(trim(y))], lambda x: x IS NOT NULL) AS items
    FROM binned
)
SELECT call_id, items FROM baskets
