-- Six 0/1 action flags per distinct event.
WITH e AS (SELECT DISTINCT * FROM match_events)
SELECT id,
       CAST(event_type = 'Pass' AS INT) AS pass_attempt,
       CAST(COALESCE(event_type = 'Pass' AND outcome = 'Successful', FALSE) AS INT) AS pass_completed,
       CAST(COALESCE(event_type = 'Pass' AND outcome = 'Successful' AND end_x - x >= 15, FALSE) AS INT) AS progressive,
       CAST(COALESCE(event_type = 'Pass' AND contains(qualifiers, 'Cross'), FALSE) AS INT) AS "cross",
       CAST(event_type IN ('Tackle', 'Interception', 'BallRecovery', 'BlockedPass', 'Clearance') AS INT) AS defensive,
       CAST(COALESCE(event_type IN ('Tackle', 'Interception', 'BallRecovery', 'BlockedPass', 'Clearance') AND x > 60, FALSE) AS INT) AS high_press
FROM e
