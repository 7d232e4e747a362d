-- Per shot: distance and angle to the goal centre, square, product and zone flags.
WITH s AS (SELECT DISTINCT * FROM match_events WHERE is_shot),
g AS (SELECT id, x, y, sqrt((100 - x) ^ 2 + (50 - y) ^ 2) AS d, abs(atan2(50 - y, 100 - x)) AS a FROM s)
SELECT id, d AS distance_to_goal, a AS angle_to_goal, d * d AS dist_squared, d * a AS dist_angle,
       CAST(COALESCE(x > 83 AND y IS NOT NULL, FALSE) AS INT) AS is_in_area,
       CAST(COALESCE(y BETWEEN 33 AND 67 AND x IS NOT NULL, FALSE) AS INT) AS is_central
FROM g
