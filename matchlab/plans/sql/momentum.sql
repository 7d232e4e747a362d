-- Per team-match: prior-3 mean goals (at least 1) minus prior-10 mean goals (at least 3).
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
         CASE WHEN ftag > fthg THEN 3 WHEN fthg = ftag THEN 1 ELSE 0 END FROM m)
SELECT match_id, team,
  CASE WHEN count(goals_for) OVER w3 >= 1 AND count(goals_for) OVER w10 >= 3
       THEN avg(goals_for) OVER w3 - avg(goals_for) OVER w10 END AS momentum
FROM tm
WINDOW w3 AS (PARTITION BY league, team ORDER BY match_date ASC NULLS LAST, match_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       w10 AS (PARTITION BY league, team ORDER BY match_date ASC NULLS LAST, match_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
