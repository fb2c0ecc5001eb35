WITH pieces AS (
    SELECT line_id, list_filter(list_transform(string_split(value, ';'), lambda p: trim(p)), lambda p: p <> '') AS ps
    FROM roll_lines WHERE value IS NOT NULL
), recs0 AS (
    SELECT line_id, list_filter(ps, lambda p: len(string_split(p, ',')) = 3) AS rs FROM pieces
), recs AS (
    SELECT line_id, CAST(i AS INTEGER) AS rec_no,
           trim(string_split(rs[i], ',')[1]) AS roll, trim(string_split(rs[i], ',')[2]) AS subject,
           trim(string_split(rs[i], ',')[3]) AS grade
    FROM recs0, range(1, len(rs) + 1) t(i)
)
SELECT CASE WHEN length(roll) >= 3 THEN roll[3:3] END AS campus, count(*) AS n_records, count(DISTINCT roll) AS n_students
FROM recs WHERE regexp_matches(roll, '^[0-9]{2}') AND (CAST(roll[1:2] AS INTEGER) > 95 OR CAST(roll[1:2] AS INTEGER) < 18) GROUP BY 1
