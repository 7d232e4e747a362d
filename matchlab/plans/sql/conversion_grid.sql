-- Goal percentage per occupied right-closed pitch cell of the attacking half.
WITH s AS (SELECT DISTINCT * FROM match_events WHERE is_shot),
c AS (SELECT CASE WHEN x > 50 AND x <= 67 THEN '(50,67]' WHEN x > 67 AND x <= 80 THEN '(67,80]'
                  WHEN x > 80 AND x <= 90 THEN '(80,90]' WHEN x > 90 AND x <= 100 THEN '(90,100]' END AS x_cell,
             CASE WHEN y > 0 AND y <= 30 THEN '(0,30]' WHEN y > 30 AND y <= 50 THEN '(30,50]'
                  WHEN y > 50 AND y <= 70 THEN '(50,70]' WHEN y > 70 AND y <= 100 THEN '(70,100]' END AS y_cell,
             CAST(COALESCE(is_goal, FALSE) AS INT) AS g FROM s)
SELECT x_cell, y_cell, CAST(COUNT(*) AS BIGINT) AS shots, 100.0 * AVG(g) AS goal_pct
FROM c WHERE x_cell IS NOT NULL AND y_cell IS NOT NULL GROUP BY x_cell, y_cell
