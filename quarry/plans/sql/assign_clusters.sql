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
, pts AS (
    SELECT line_id, features FROM p
    WHERE set_name = 'seven' AND list_bool_and(list_transform(features, lambda x: isfinite(x)))
), c AS (
    SELECT CAST(row_number() OVER (ORDER BY line_id) - 1 AS INTEGER) AS cluster, features AS center
    FROM (SELECT * FROM pts ORDER BY line_id LIMIT 6)
), d AS (
    SELECT pts.line_id, pts.features, c.cluster, c.center,
           list_reduce(list_transform(list_zip(pts.features, c.center), lambda z: (z[1] - z[2]) * (z[1] - z[2])),
                       lambda a, b: a + b) AS dist
    FROM pts, c
), best AS (
    SELECT line_id, features, arg_min(cluster, (dist, cluster)) AS cluster, min(dist) AS sq_distance
    FROM d GROUP BY line_id, features
)
SELECT line_id, cluster, sq_distance FROM best
