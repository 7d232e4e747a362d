-- Every event-feed team against both sides of its match, by the names that the spellings stand for.
WITH m AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
e AS (SELECT DISTINCT id, match_id, team_name, is_goal, is_shot FROM match_events),
texts AS (SELECT team_name AS t FROM e UNION SELECT home_team FROM m UNION SELECT away_team FROM m),
stands AS (SELECT t, t AS name FROM texts WHERE t IS NOT NULL UNION SELECT t, canonical FROM texts JOIN team_aliases ON alias = t),
f AS (SELECT match_id, team_name, count(*) FILTER (WHERE is_goal) AS goals, count(*) FILTER (WHERE is_shot) AS shots FROM e GROUP BY ALL),
p AS (SELECT f.*, EXISTS (SELECT 1 FROM stands a JOIN stands b USING (name) WHERE a.t = f.team_name AND b.t = m.home_team) AS home,
             EXISTS (SELECT 1 FROM stands a JOIN stands b USING (name) WHERE a.t = f.team_name AND b.t = m.away_team) AS away
      FROM f JOIN m ON m.id = f.match_id),
s AS (SELECT id, 1 AS is_home, home_team AS team, fthg AS goals, hs AS shots FROM m UNION ALL SELECT id, 0, away_team, ftag, as_ FROM m),
c AS (SELECT match_id, home, sum(goals) AS goals, sum(shots) AS shots FROM p WHERE home <> away GROUP BY ALL),
seen AS (SELECT DISTINCT match_id, 0 AS none FROM f),
r AS (SELECT s.id AS match_id, s.is_home, s.team, s.goals AS export_goals, s.shots AS export_shots,
        COALESCE(c.goals, seen.none) AS feed_goals, COALESCE(c.shots, seen.none) AS feed_shots
      FROM s LEFT JOIN seen ON seen.match_id = s.id LEFT JOIN c ON c.match_id = s.id AND c.home = (s.is_home = 1))
SELECT match_id, is_home, team, export_goals, feed_goals, export_shots, feed_shots,
  CASE WHEN export_goals = feed_goals AND export_shots = feed_shots THEN 1 ELSE 0 END AS agrees FROM r
