-- Completed passes whose next event in the match belongs to another player of the same team.
WITH e AS (SELECT DISTINCT id, match_id, minute, second, team_name, player_id, event_type, outcome FROM match_events
           WHERE team_name IS NOT NULL AND player_id IS NOT NULL),
n AS (SELECT *, lead(team_name) OVER w AS next_team, lead(player_id) OVER w AS receiver_id FROM e
      WINDOW w AS (PARTITION BY match_id ORDER BY minute, second, id))
SELECT match_id, team_name, player_id AS passer_id, receiver_id, count(*) AS passes FROM n
WHERE event_type = 'Pass' AND outcome = 'Successful' AND next_team = team_name AND receiver_id <> player_id
GROUP BY ALL
