-- Per team-match, distinct players who completed a pass.
WITH e AS (SELECT DISTINCT * FROM match_events)
SELECT match_id, team_name,
       CAST(COUNT(DISTINCT CASE WHEN event_type = 'Pass' AND outcome = 'Successful' THEN player_id END) AS BIGINT) AS passers
FROM e WHERE team_name IS NOT NULL GROUP BY match_id, team_name
