-- Goal percentage of shots by x band.
WITH s AS (SELECT DISTINCT * FROM match_events WHERE is_shot),
b AS (SELECT CASE WHEN x >= 0 AND x <= 33 THEN '[0,33]' WHEN x > 33 AND x <= 67 THEN '(33,67]'
                  WHEN x > 67 AND x <= 85 THEN '(67,85]' WHEN x > 85 AND x <= 100 THEN '(85,100]' END AS band,
             COALESCE(is_goal, FALSE) AS g FROM s)
SELECT band, CAST(COUNT(*) AS BIGINT) AS shots, CAST(COUNT(*) FILTER (WHERE g) AS BIGINT) AS goals,
       100.0 * COUNT(*) FILTER (WHERE g) / COUNT(*) AS goal_pct
FROM b WHERE band IS NOT NULL GROUP BY band
