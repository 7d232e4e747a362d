-- Every shot against all goals of its match that come before it by minute, second and id.
WITH e AS (SELECT DISTINCT id, match_id, minute, second, team_name, is_shot, is_goal FROM match_events),
g AS (SELECT * FROM e WHERE is_goal AND team_name IS NOT NULL),
s AS (SELECT e.id, e.match_id, any_value(e.team_name) AS team,
        count(g.id) FILTER (WHERE g.team_name = e.team_name) AS own, count(g.id) FILTER (WHERE g.team_name <> e.team_name) AS other
      FROM e LEFT JOIN g ON g.match_id = e.match_id AND (g.minute, g.second, g.id) < (e.minute, e.second, e.id)
      WHERE e.is_shot GROUP BY e.id, e.match_id)
SELECT id, match_id, CASE WHEN team IS NOT NULL THEN own END AS goals_for, CASE WHEN team IS NOT NULL THEN other END AS goals_against,
  CASE WHEN team IS NULL THEN NULL WHEN own > other THEN 'winning' WHEN own = other THEN 'drawing' ELSE 'losing' END AS game_state
FROM s
