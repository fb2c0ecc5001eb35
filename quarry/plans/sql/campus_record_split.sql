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
SELECT r.line_id, r.rec_no, r.roll, CASE WHEN length(r.roll) >= 3 THEN r.roll[3:3] END AS campus,
       coalesce(c.bucket, 5) AS bucket
FROM recs r LEFT JOIN campus_codes c ON c.code = CASE WHEN length(r.roll) >= 3 THEN r.roll[3:3] END
WHERE regexp_matches(r.roll, '^[0-9]{2}') AND (CAST(r.roll[1:2] AS INTEGER) > 95 OR CAST(r.roll[1:2] AS INTEGER) < 18)
