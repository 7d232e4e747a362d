-- First-seen name and team, and event count, of every event-feed player id.
WITH e AS (SELECT DISTINCT * FROM match_events),
named AS (
  SELECT player_id, player_name, team_name,
         row_number() OVER (PARTITION BY player_id ORDER BY match_id, id) AS rn
  FROM e WHERE player_id IS NOT NULL AND player_name IS NOT NULL AND player_name <> ''),
counts AS (SELECT player_id, COUNT(*) AS events FROM e WHERE player_id IS NOT NULL GROUP BY player_id)
SELECT c.player_id, n.player_name, n.team_name, CAST(c.events AS BIGINT) AS events
FROM counts c LEFT JOIN named n ON n.player_id = c.player_id AND n.rn = 1
