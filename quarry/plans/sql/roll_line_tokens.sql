WITH t AS (
    SELECT line_id, list_filter(list_transform(regexp_split_to_array(value, '[;,]'), lambda x: trim(x)), lambda x: x <> '') AS ts
    FROM roll_lines WHERE value IS NOT NULL
)
SELECT line_id, CAST(i AS INTEGER) AS token_no, ts[i] AS token FROM t, range(1, len(ts) + 1) r(i)
