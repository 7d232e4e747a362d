-- Per match: each side's days since its previous dated match (7 if none, null if undated), and
-- over its previous five matches (at least two) the mean goals, sample sd and sd / (mean + 0.01).
WITH m0 AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
m AS (SELECT * EXCLUDE (id, date), id AS match_id,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS match_date FROM m0),
tm AS (
  SELECT match_id, league, match_date, home_team AS team, 1 AS is_home, fthg AS goals_for FROM m
  UNION ALL
  SELECT match_id, league, match_date, away_team, 0, ftag FROM m),
s AS (
  SELECT match_id, is_home,
    CASE WHEN match_date IS NOT NULL THEN coalesce(
      CAST(date_diff('day', lag(match_date) OVER (PARTITION BY league, team ORDER BY match_date ASC NULLS LAST, match_id), match_date) AS INTEGER), 7) END AS rest,
    CASE WHEN count(goals_for) OVER w >= 2 THEN avg(goals_for) OVER w END AS mean,
    CASE WHEN count(goals_for) OVER w >= 2 THEN stddev_samp(goals_for) OVER w END AS sd
  FROM tm
  WINDOW w AS (PARTITION BY league, team ORDER BY match_date ASC NULLS LAST, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT match_id,
  max(CASE WHEN is_home = 1 THEN rest END) AS home_rest_days,
  max(CASE WHEN is_home = 1 THEN mean END) AS home_goals_mean5,
  max(CASE WHEN is_home = 1 THEN sd END) AS home_goals_sd5,
  max(CASE WHEN is_home = 1 THEN sd / (mean + 0.01) END) AS home_goals_cv5,
  max(CASE WHEN is_home = 0 THEN rest END) AS away_rest_days,
  max(CASE WHEN is_home = 0 THEN mean END) AS away_goals_mean5,
  max(CASE WHEN is_home = 0 THEN sd END) AS away_goals_sd5,
  max(CASE WHEN is_home = 0 THEN sd / (mean + 0.01) END) AS away_goals_cv5,
  max(CASE WHEN is_home = 1 THEN rest END) - max(CASE WHEN is_home = 0 THEN rest END) AS rest_advantage
FROM s GROUP BY match_id
