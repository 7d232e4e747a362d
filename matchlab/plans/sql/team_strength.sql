-- Per match: each side's pre-match points and goal difference per game, and rating = ppg + 0.25 gdpg.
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
s AS (SELECT match_id, is_home,
        COALESCE(avg(points) OVER w, 0) AS ppg,
        COALESCE(avg(points) OVER w, 0) + 0.25 * COALESCE(avg(goals_for - goals_against) OVER w, 0) AS rating
      FROM tm
      WINDOW w AS (PARTITION BY league, team ORDER BY match_date ASC NULLS LAST, match_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT h.match_id, h.rating AS home_strength_rating, a.rating AS away_strength_rating,
       h.ppg AS home_points_per_game_pre, a.ppg AS away_points_per_game_pre, h.rating - a.rating AS strength_rating_diff
FROM s h JOIN s a ON h.match_id = a.match_id AND h.is_home = 1 AND a.is_home = 0
