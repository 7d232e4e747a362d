-- Per event: twelve 0/1 flags by case-sensitive substring of the raw tag text.
WITH e AS (SELECT DISTINCT * FROM match_events)
SELECT id,
  CAST(COALESCE(contains(qualifiers, 'BigChance'), FALSE) AS INT) AS is_big_chance,
  CAST(COALESCE(contains(qualifiers, '"Head"'), FALSE) AS INT) AS is_header,
  CAST(COALESCE(contains(qualifiers, 'RightFoot'), FALSE) AS INT) AS is_right_foot,
  CAST(COALESCE(contains(qualifiers, 'LeftFoot'), FALSE) AS INT) AS is_left_foot,
  CAST(COALESCE(contains(qualifiers, 'FastBreak'), FALSE) AS INT) AS is_counter,
  CAST(COALESCE(contains(qualifiers, 'FromCorner'), FALSE) AS INT) AS from_corner,
  CAST(COALESCE(contains(qualifiers, '"Penalty"'), FALSE) AS INT) AS is_penalty,
  CAST(COALESCE(contains(qualifiers, 'Volley'), FALSE) AS INT) AS is_volley,
  CAST(COALESCE(contains(qualifiers, 'FirstTouch'), FALSE) AS INT) AS first_touch,
  CAST(COALESCE(contains(qualifiers, 'SetPiece'), FALSE) AS INT) AS is_set_piece,
  CAST(COALESCE(contains(qualifiers, 'ThroughBall'), FALSE) AS INT) AS is_through_ball,
  CAST(COALESCE(contains(qualifiers, 'Cross'), FALSE) AS INT) AS is_cross
FROM e
