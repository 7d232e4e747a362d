-- Per team-match: late (minute >= 75) over early goals in the previous five matches.
WITH m0 AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
m AS (SELECT * EXCLUDE (id, date), id AS match_id,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS match_date FROM m0),
tm AS (
  SELECT match_id, league, match_date, home_team AS team, away_team AS opponent, 1 AS is_home,
         fthg AS goals_for, ftag AS goals_against, hs AS shots_for, as_ AS shots_against, hst AS sot_for, ast AS sot_against,
         hc AS corners_for, hr AS reds_for, hy AS yellows_for, ay AS yellows_against, hy + 2 * hr AS cards_for,
         CASE WHEN fthg > ftag THEN 3 WHEN fthg = ftag THEN 1 ELSE 0 END AS points FROM m
  UNION ALL
  SELECT match_id, league, match_date, away_team, home_team, 0,
         ftag, fthg, as_, hs, ast, hst, ac, ar, ay, hy, ay + 2 * ar,
         CASE WHEN ftag > fthg THEN 3 WHEN fthg = ftag THEN 1 ELSE 0 END FROM m),
e AS (SELECT DISTINCT * FROM match_events),
g AS (SELECT match_id, team_name, count(*) FILTER (WHERE is_goal AND minute >= 75) AS late,
             count(*) FILTER (WHERE is_goal AND minute < 75) AS early
      FROM e WHERE team_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT tm.*, COALESCE(g.late, 0) AS late, COALESCE(g.early, 0) AS early
      FROM tm LEFT JOIN g ON g.match_id = tm.match_id AND g.team_name = tm.team)
SELECT match_id, team,
  CASE WHEN count(*) OVER w >= 2 AND sum(early) OVER w > 0
       THEN CAST(sum(late) OVER w AS DOUBLE) / sum(early) OVER w END AS clutch_ratio
FROM r
WINDOW w AS (PARTITION BY league, team ORDER BY match_date ASC NULLS LAST, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
