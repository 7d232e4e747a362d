-- Per match: earlier meetings (time order) with the same home and away club: counts of meetings,
-- home wins, draws and away wins, the home-win rate and the mean total goals (null before any).
WITH m0 AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
m AS (SELECT * EXCLUDE (id, date), id AS match_id,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS match_date FROM m0)
SELECT match_id, home_team, away_team,
  count(*) OVER w AS h2h_meetings,
  coalesce(sum(CASE WHEN ftr = 'H' THEN 1 ELSE 0 END) OVER w, 0) AS h2h_home_wins,
  coalesce(sum(CASE WHEN ftr = 'D' THEN 1 ELSE 0 END) OVER w, 0) AS h2h_draws,
  coalesce(sum(CASE WHEN ftr = 'A' THEN 1 ELSE 0 END) OVER w, 0) AS h2h_away_wins,
  CASE WHEN count(*) OVER w > 0 THEN sum(CASE WHEN ftr = 'H' THEN 1 ELSE 0 END) OVER w / count(*) OVER w END AS h2h_home_win_rate,
  avg(CAST(fthg + ftag AS DOUBLE)) OVER w AS h2h_total_goals_avg
FROM m
WINDOW w AS (PARTITION BY home_team, away_team ORDER BY match_date ASC NULLS LAST, match_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
