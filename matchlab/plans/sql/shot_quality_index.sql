-- Per shot: fixed-weight quality index.
WITH s AS (SELECT DISTINCT * FROM match_events WHERE is_shot),
q AS (SELECT id, x, y, CASE WHEN json_valid(qualifiers) AND json_type(qualifiers::JSON) = 'ARRAY' THEN list_filter(json_extract_string(qualifiers, '$[*].type.displayName'), lambda n: n IS NOT NULL AND n <> '') ELSE []::VARCHAR[] END AS names, sqrt((100 - x) ^ 2 + (50 - y) ^ 2) AS d FROM s),
m AS (SELECT GREATEST(1.0, COALESCE(MAX(d), 0.0)) AS dmax FROM q)
SELECT id,
  0.38 * CAST(list_contains(names, 'BigChance') AS INT)
  + 0.18 * CAST(COALESCE(x > 83 AND y IS NOT NULL, FALSE) AS INT)
  + 0.12 * CAST(list_contains(names, 'FastBreak') AS INT)
  + 0.10 * CAST(COALESCE(y BETWEEN 33 AND 67 AND x IS NOT NULL, FALSE) AS INT)
  + 0.22 * (1.0 - d / dmax) AS quality_index
FROM q, m
