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
, r AS (SELECT DISTINCT roll FROM recs), p AS (
    SELECT roll, CASE WHEN regexp_matches(roll, '^[0-9]{2}') THEN CAST(roll[1:2] AS INTEGER) END AS yy,
           CASE WHEN length(roll) >= 3 THEN roll[3:3] END AS campus,
           CASE WHEN regexp_full_match(roll[4:], '[0-9]+') THEN TRY_CAST(roll[4:] AS BIGINT) END AS serial
    FROM r)
SELECT roll, yy, campus, serial, CAST(CASE WHEN yy >= 95 THEN 1900 + yy ELSE 2000 + yy END AS INTEGER) AS year FROM p
