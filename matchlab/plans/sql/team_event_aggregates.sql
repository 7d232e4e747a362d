-- Per team-match sums of action flags, pass accuracy and high-press share.
WITH e AS (SELECT DISTINCT * FROM match_events),
f AS (
  SELECT match_id, team_name,
         CAST(event_type = 'Pass' AS INT) AS pa,
         CAST(COALESCE(event_type = 'Pass' AND outcome = 'Successful', FALSE) AS INT) AS pc,
         CAST(COALESCE(event_type = 'Pass' AND outcome = 'Successful' AND end_x - x >= 15, FALSE) AS INT) AS pr,
         CAST(COALESCE(event_type = 'Pass' AND contains(qualifiers, 'Cross'), FALSE) AS INT) AS cr,
         CAST(event_type IN ('Tackle', 'Interception', 'BallRecovery', 'BlockedPass', 'Clearance') AS INT) AS de,
         CAST(COALESCE(event_type IN ('Tackle', 'Interception', 'BallRecovery', 'BlockedPass', 'Clearance') AND x > 60, FALSE) AS INT) AS hp
  FROM e WHERE team_name IS NOT NULL)
SELECT match_id, team_name,
       CAST(SUM(pa) AS BIGINT) AS passes, CAST(SUM(pc) AS BIGINT) AS completed,
       CAST(SUM(pr) AS BIGINT) AS progressive, CAST(SUM(cr) AS BIGINT) AS crosses,
       CAST(SUM(de) AS BIGINT) AS defensive, CAST(SUM(hp) AS BIGINT) AS high_press,
       CASE WHEN SUM(pa) = 0 THEN 0.0 ELSE SUM(pc)::DOUBLE / SUM(pa) END AS pass_accuracy,
       CASE WHEN SUM(de) = 0 THEN 0.0 ELSE SUM(hp)::DOUBLE / SUM(de) END AS high_press_pct
FROM f GROUP BY match_id, team_name
