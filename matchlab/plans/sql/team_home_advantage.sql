-- Per club with home and away matches: mean goals for and against at home and away, and home minus away goals.
WITH m AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
h AS (SELECT home_team AS team, avg(fthg) AS home_goals_avg, avg(ftag) AS home_conceded_avg FROM m GROUP BY home_team),
a AS (SELECT away_team AS team, avg(ftag) AS away_goals_avg, avg(fthg) AS away_conceded_avg FROM m GROUP BY away_team)
SELECT team, home_goals_avg, home_conceded_avg, away_goals_avg, away_conceded_avg,
  home_goals_avg - away_goals_avg AS home_advantage
FROM h JOIN a USING (team)
