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
SELECT roll, CAST(arg_min(CASE upper(grade) WHEN 'A' THEN 4 WHEN 'B' THEN 3 WHEN 'C' THEN 2 WHEN 'D' THEN 1 WHEN 'F' THEN 0 END, (line_id, rec_no)) AS INTEGER) AS first_points,
       arg_min(line_id, (line_id, rec_no)) AS first_line_id
FROM recs WHERE CASE upper(grade) WHEN 'A' THEN 4 WHEN 'B' THEN 3 WHEN 'C' THEN 2 WHEN 'D' THEN 1 WHEN 'F' THEN 0 END IS NOT NULL GROUP BY roll
