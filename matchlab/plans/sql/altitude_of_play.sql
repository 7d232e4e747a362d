-- Per team-match, mean x of passes, recoveries, tackles and interceptions.
WITH e AS (SELECT DISTINCT * FROM match_events)
SELECT match_id, team_name,
       AVG(CASE WHEN event_type IN ('Pass', 'BallRecovery', 'Tackle', 'Interception') THEN x END) AS altitude
FROM e WHERE team_name IS NOT NULL GROUP BY match_id, team_name
