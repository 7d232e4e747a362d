-- Per shot: the nine-cell goal-mouth zone.
WITH s AS (SELECT DISTINCT * FROM match_events WHERE is_shot)
SELECT id,
  CASE WHEN goal_mouth_y IS NULL OR goal_mouth_z IS NULL THEN 'unknown'
       ELSE (CASE WHEN goal_mouth_y < 33 THEN 'left' WHEN goal_mouth_y > 67 THEN 'right' ELSE 'center' END)
            || '_' ||
            (CASE WHEN goal_mouth_z < 33 THEN 'low' WHEN goal_mouth_z > 67 THEN 'high' ELSE 'mid' END)
  END AS porteria_zone
FROM s
