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
, k AS (
    SELECT *, CAST(roll[1:2] AS INTEGER) AS yy, CAST(roll[4:] AS BIGINT) AS serial FROM recs
    WHERE regexp_full_match(roll, '[0-9]{2}[A-Za-z][0-9]+')
)
SELECT row_number() OVER (ORDER BY CASE WHEN yy >= 95 THEN 1900 + yy ELSE 2000 + yy END,
                          roll[3:3] COLLATE "C", serial, roll COLLATE "C", line_id, rec_no) AS pos,
       line_id, rec_no, roll, CAST(CASE WHEN yy >= 95 THEN 1900 + yy ELSE 2000 + yy END AS INTEGER) AS year, serial
FROM k
