WITH t AS (
    SELECT line_id, set_name, trim(value) AS v FROM point_lines WHERE value IS NOT NULL AND trim(value) <> ''
), i AS (
    SELECT *, CASE WHEN regexp_full_match(v, '\(.*\)') OR regexp_full_match(v, '\[.*\]')
                   THEN v[2:length(v) - 1] ELSE v END AS inner_text FROM t
), f AS (
    SELECT *, list_transform(string_split(inner_text, ','), lambda x: trim(x)) AS fs FROM i
), p AS (
    SELECT line_id, set_name,
           list_transform(fs, lambda x: CAST(x AS DOUBLE)) AS features
    FROM f
    WHERE NOT regexp_matches(inner_text, '[\[\]()]')
      AND list_bool_and(list_transform(fs, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
      AND len(fs) = CASE set_name WHEN 'five' THEN 5 WHEN 'seven' THEN 7 END
)
SELECT * FROM p WHERE list_bool_and(list_transform(features, lambda x: isfinite(x)))
