-- Shots by each match's away team (exact text), goal as 0/1.
WITH s AS (SELECT DISTINCT * FROM match_events WHERE is_shot),
m AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT s.id, s.match_id, s.team_name, s.player_name, s.x, s.y, CAST(COALESCE(s.is_goal, FALSE) AS INT) AS is_goal
FROM s JOIN m ON m.id = s.match_id AND s.team_name = m.away_team
