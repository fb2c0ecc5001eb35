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
),
cube_in AS (SELECT cells[1] AS c1, cells[2] AS c2, cells[3] AS c3, cells[4] AS c4, cells[5] AS c5, cells[6] AS c6, cells[7] AS c7, cells[8] AS c8, cells[9] AS c9 FROM baskets),
cubed AS (
    SELECT list_sort(list_filter([CASE WHEN grouping(c1) = 0 THEN c1 END, CASE WHEN grouping(c2) = 0 THEN c2 END, CASE WHEN grouping(c3) = 0 THEN c3 END, CASE WHEN grouping(c4) = 0 THEN c4 END, CASE WHEN grouping(c5) = 0 THEN c5 END, CASE WHEN grouping(c6) = 0 THEN c6 END, CASE WHEN grouping(c7) = 0 THEN c7 END, CASE WHEN grouping(c8) = 0 THEN c8 END, CASE WHEN grouping(c9) = 0 THEN c9 END],
                                 lambda x: x IS NOT NULL)) AS items,
           (grouping(c1) = 1 OR c1 IS NOT NULL) AND (grouping(c2) = 1 OR c2 IS NOT NULL) AND (grouping(c3) = 1 OR c3 IS NOT NULL) AND (grouping(c4) = 1 OR c4 IS NOT NULL) AND (grouping(c5) = 1 OR c5 IS NOT NULL) AND (grouping(c6) = 1 OR c6 IS NOT NULL) AND (grouping(c7) = 1 OR c7 IS NOT NULL) AND (grouping(c8) = 1 OR c8 IS NOT NULL) AND (grouping(c9) = 1 OR c9 IS NOT NULL) AS complete,
           count(*) AS n
    FROM cube_in GROUP BY CUBE (c1, c2, c3, c4, c5, c6, c7, c8, c9)
),
freq AS (
    SELECT items, CAST(len(items) AS INTEGER) AS size, n FROM cubed
    WHERE complete AND len(items) >= 1 AND n >= (SELECT CAST(floor(0.1 * count(*) + 0.5) AS BIGINT) FROM baskets)
),
nb AS (SELECT count(*)::DOUBLE AS n FROM baskets),
splits AS (
    SELECT s.items AS antecedent, list_filter(f.items, lambda x: NOT list_contains(s.items, x)) AS consequent,
           s.n AS a, f.n AS ab, f.items AS whole
    FROM freq f JOIN freq s ON s.size < f.size AND list_has_all(f.items, s.items)
    WHERE f.size >= 2
),
rules AS (
    SELECT sp.antecedent, sp.consequent, sp.a, c.n AS b, sp.ab,
           sp.ab / sp.a AS confidence, sp.ab * nb.n / (sp.a * c.n) AS lift,
           sp.ab / nb.n - (sp.a / nb.n) * (c.n / nb.n) AS leverage,
           sp.a * (nb.n - c.n) / nb.n / (sp.a - sp.ab + 1.0) AS conviction
    FROM splits sp JOIN freq c ON c.items = sp.consequent, nb
),
steps AS (
    SELECT CAST(c AS INTEGER) AS cycles, (20 - c) / 20.0 AS min_support,
           CAST((2 * (20 - c) * (SELECT count(*) FROM baskets) + 20) // 40 AS BIGINT) AS min_count
    FROM range(1, 19) r(c)
),
per_step AS (
    SELECT s.cycles, s.min_support, s.min_count,
           (SELECT count(*) FROM rules WHERE confidence >= 0.8 AND ab >= s.min_count) AS n_rules
    FROM steps s
),
chosen AS (
    SELECT coalesce((SELECT min(cycles) FROM per_step WHERE n_rules >= 100), 18) AS cycles
),
pick AS (SELECT p.* FROM per_step p JOIN chosen USING (cycles))
SELECT CAST(row_number() OVER (ORDER BY confidence DESC, ab DESC, array_to_string(antecedent, ', ') COLLATE "C",
                               array_to_string(consequent, ', ') COLLATE "C") AS INTEGER) AS rank, antecedent, consequent, a, b, ab, confidence, lift, leverage, conviction,
       (SELECT min_support FROM pick) AS min_support, (SELECT cycles FROM pick) AS cycles
FROM rules WHERE confidence >= 0.8 AND ab >= (SELECT min_count FROM pick)
ORDER BY rank LIMIT 100
