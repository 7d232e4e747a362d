-- Per shot: ten 0/1 flags by exact tag-name membership.
WITH e AS (SELECT DISTINCT * FROM match_events WHERE is_shot),
q AS (SELECT id, CASE WHEN json_valid(qualifiers) AND json_type(qualifiers::JSON) = 'ARRAY' THEN list_filter(json_extract_string(qualifiers, '$[*].type.displayName'), lambda n: n IS NOT NULL AND n <> '') ELSE []::VARCHAR[] END AS names FROM e)
SELECT id,
  CAST(list_contains(names, 'BigChance') AS INT) AS is_big_chance,
  CAST(list_contains(names, 'Head') AS INT) AS is_header,
  CAST(list_contains(names, 'RightFoot') AS INT) AS is_right_foot,
  CAST(list_contains(names, 'LeftFoot') AS INT) AS is_left_foot,
  CAST(list_contains(names, 'FastBreak') AS INT) AS is_counter,
  CAST(list_contains(names, 'FromCorner') AS INT) AS from_corner,
  CAST(list_contains(names, 'Penalty') AS INT) AS is_penalty,
  CAST(list_contains(names, 'Volley') AS INT) AS is_volley,
  CAST(list_contains(names, 'FirstTouch') AS INT) AS first_touch,
  CAST(list_contains(names, 'SetPiece') AS INT) AS is_set_piece
FROM q
