WITH bins AS (
WITH d AS (SELECT DISTINCT * FROM marketing_calls),
s AS (SELECT min(age)::DOUBLE AS alo, max(age)::DOUBLE AS ahi, min(balance)::DOUBLE AS blo, max(balance)::DOUBLE AS bhi FROM d)
SELECT call_id,
  CASE WHEN age IS NULL THEN NULL ELSE CAST(
    (age > alo + (1 * (ahi - alo)) / 3)::INT + (age > alo + (2 * (ahi - alo)) / 3)::INT AS INTEGER) END AS age_bin,
  CASE WHEN balance IS NULL THEN NULL ELSE CAST(
    (balance > blo + (1 * (bhi - blo)) / 5)::INT + (balance > blo + (2 * (bhi - blo)) / 5)::INT
    + (balance > blo + (3 * (bhi - blo)) / 5)::INT + (balance > blo + (4 * (bhi - blo)) / 5)::INT AS INTEGER) END AS balance_bin
FROM d, s
),
cells AS (
    SELECT ['age=' || age_bin::VARCHAR, 'job=' || lower(trim(job)), 'marital=' || lower(trim(marital)), 'education=' || lower(trim(education)), 'credit_default=' || lower(trim(credit_default)), 'balance=' || balance_bin::VARCHAR, 'housing=' || lower(trim(housing)), 'loan=' || lower(trim(loan)), 'contact=' || lower(trim(contact)), 'month=' || lower(trim(month)), 'y=' || lower(trim(y))] AS cells
    FROM (SELECT DISTINCT * FROM marketing_calls) JOIN bins USING (call_id)
),
baskets AS (SELECT list_filter(cells, lambda x: x IS NOT NULL) AS items FROM cells),
tested AS (SELECT list_sort(items) AS items, count(*) AS w FROM baskets GROUP BY 1),
subsets AS (
    SELECT list_filter(items, lambda x, i: (m >> (i - 1)) & 1 = 1) AS items, w
    FROM tested, range(1, 2048) r(m) WHERE m < (1 << len(items))
),
freq AS (
    SELECT items, CAST(len(items) AS INTEGER) AS size, sum(w)::BIGINT AS n FROM subsets GROUP BY items
    HAVING sum(w) >= (SELECT CAST(floor(0.05 * count(*) + 0.5) AS BIGINT) FROM baskets)
),
nb AS (SELECT count(*)::DOUBLE AS n FROM baskets),
splits AS (
    SELECT s.items AS antecedent, list_filter(f.items, lambda x: NOT list_contains(s.items, x)) AS consequent,
           s.n AS a, f.n AS ab, f.items AS whole
    FROM freq f JOIN freq s ON s.size < f.size AND list_has_all(f.items, s.items)
    WHERE f.size >= 2 AND f.n <= (SELECT floor(0.25 * count(*) + 0.5) FROM baskets)
),
rules AS (
    SELECT sp.antecedent, sp.consequent, sp.a, c.n AS b, sp.ab,
           sp.ab / sp.a AS confidence, sp.ab * nb.n / (sp.a * c.n) AS lift,
           sp.ab / nb.n - (sp.a / nb.n) * (c.n / nb.n) AS leverage,
           sp.a * (nb.n - c.n) / nb.n / (sp.a - sp.ab + 1.0) AS conviction
    FROM splits sp JOIN freq c ON c.items = sp.consequent, nb
),
steps AS (
    SELECT CAST(c AS INTEGER) AS cycles, (40 - c) / 40.0 AS min_support,
           CAST((2 * (40 - c) * (SELECT count(*) FROM baskets) + 40) // 80 AS BIGINT) AS min_count
    FROM range(31, 39) r(c)
),
per_step AS (
    SELECT s.cycles, s.min_support, s.min_count,
           (SELECT count(*) FROM rules WHERE confidence >= 0.8 AND ab >= s.min_count) AS n_rules
    FROM steps s
),
chosen AS (
    SELECT coalesce((SELECT min(cycles) FROM per_step WHERE n_rules >= 30), 38) AS cycles
),
pick AS (SELECT p.* FROM per_step p JOIN chosen USING (cycles))
SELECT CAST(row_number() OVER (ORDER BY confidence DESC, ab DESC, array_to_string(antecedent, ', ') COLLATE "C",
                               array_to_string(consequent, ', ') COLLATE "C") AS INTEGER) AS rank, antecedent, consequent, a, b, ab, confidence, lift, leverage, conviction,
       (SELECT min_support FROM pick) AS min_support, (SELECT cycles FROM pick) AS cycles
FROM rules WHERE confidence >= 0.8 AND ab >= (SELECT min_count FROM pick)
ORDER BY rank LIMIT 30
