WITH pieces AS (
    SELECT line_id, arrived_at, list_filter(list_transform(string_split(value, ';'), lambda p: trim(p)), lambda p: p <> '') AS ps
    FROM roll_lines WHERE value IS NOT NULL
), recs0 AS (
    SELECT line_id, arrived_at, list_filter(ps, lambda p: len(string_split(p, ',')) = 3) AS rs FROM pieces
), recs AS (
    SELECT line_id, arrived_at, i AS rec_no, trim(string_split(rs[i], ',')[1]) AS roll,
           upper(trim(string_split(rs[i], ',')[2])) AS subject, upper(trim(string_split(rs[i], ',')[3])) AS grade
    FROM recs0, range(1, len(rs) + 1) t(i)
), results AS (
    SELECT * FROM recs WHERE grade IN ('A', 'B', 'C', 'D', 'F')
    QUALIFY row_number() OVER (PARTITION BY roll, subject ORDER BY arrived_at, line_id, rec_no) = 1
), pairs AS (
    SELECT a.subject AS earlier_subject, b.subject AS later_subject, a.grade = 'F' AS first_failed, b.grade = 'F' AS then_failed
    FROM results a JOIN results b ON a.roll = b.roll AND (a.arrived_at, a.line_id, a.rec_no) < (b.arrived_at, b.line_id, b.rec_no)
), counts AS (
    SELECT earlier_subject, later_subject, count(*) FILTER (first_failed) AS n_failed, count(*) FILTER (first_failed AND then_failed) AS n_failed_both,
           count(*) FILTER (NOT first_failed) AS n_passed, count(*) FILTER (NOT first_failed AND then_failed) AS n_passed_then_failed
    FROM pairs GROUP BY ALL
)
SELECT *, n_failed_both / nullif(n_failed, 0) AS risk_after_failure, n_passed_then_failed / nullif(n_passed, 0) AS risk_after_pass FROM counts
