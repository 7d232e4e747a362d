-- Per team-match, goals from minute 75 on and before it.
WITH e AS (SELECT DISTINCT * FROM match_events)
SELECT match_id, team_name,
       CAST(COUNT(*) FILTER (WHERE is_goal AND minute >= 75) AS BIGINT) AS late_goals,
       CAST(COUNT(*) FILTER (WHERE is_goal AND minute < 75) AS BIGINT) AS early_goals
FROM e WHERE team_name IS NOT NULL GROUP BY match_id, team_name
