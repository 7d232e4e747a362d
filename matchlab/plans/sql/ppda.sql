-- Per team-match passes allowed per defensive action beyond x = 40.
WITH e AS (SELECT DISTINCT * FROM match_events),
teams AS (SELECT DISTINCT match_id, team_name FROM e WHERE team_name IS NOT NULL),
passes AS (SELECT match_id, team_name FROM e WHERE event_type = 'Pass' AND outcome = 'Successful' AND x > 40),
counted AS (
  SELECT t.match_id, t.team_name,
         (SELECT COUNT(*) FROM passes p WHERE p.match_id = t.match_id
            AND (p.team_name IS NULL OR p.team_name <> t.team_name)) AS allowed,
         (SELECT COUNT(*) FROM e d WHERE d.match_id = t.match_id AND d.team_name = t.team_name
            AND d.event_type IN ('Tackle', 'Interception', 'BlockedPass', 'Clearance') AND d.x > 40) AS actions
  FROM teams t)
SELECT match_id, team_name, CAST(allowed AS BIGINT) AS allowed, CAST(actions AS BIGINT) AS actions,
       allowed::DOUBLE / GREATEST(actions, 1) AS ppda
FROM counted
