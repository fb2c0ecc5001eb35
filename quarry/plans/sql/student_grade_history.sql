WITH pieces AS (
    SELECT line_id, arrived_at, list_filter(list_transform(string_split(value, ';'), lambda p: trim(p)), lambda p: p <> '') AS ps
    FROM roll_lines WHERE value IS NOT NULL
), recs0 AS (
    SELECT line_id, arrived_at, list_filter(ps, lambda p: len(string_split(p, ',')) = 3) AS rs FROM pieces
), recs AS (
    SELECT line_id, arrived_at, i AS rec_no, trim(string_split(rs[i], ',')[1]) AS roll,
           upper(trim(string_split(rs[i], ',')[2])) AS subject, upper(trim(string_split(rs[i], ',')[3])) AS grade
    FROM recs0, range(1, len(rs) + 1) t(i)
), last AS (
    SELECT * FROM recs QUALIFY row_number() OVER (PARTITION BY roll, subject, arrived_at ORDER BY line_id DESC, rec_no DESC) = 1
), starts AS (
    SELECT * FROM last
    QUALIFY grade IS DISTINCT FROM lag(grade) OVER (PARTITION BY roll, subject ORDER BY arrived_at)
)
SELECT roll, subject, CAST(row_number() OVER w AS INTEGER) AS version, grade, arrived_at AS valid_from, lead(arrived_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY roll, subject ORDER BY arrived_at)
