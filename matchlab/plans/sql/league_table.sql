-- Standings from both sides of every current match.
WITH m AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
s AS (SELECT league, season, home_team AS team, fthg AS f, ftag AS a FROM m UNION ALL SELECT league, season, away_team, ftag, fthg FROM m),
t AS (SELECT league, season, team, count(*) AS played, count(*) FILTER (WHERE f > a) AS won, count(*) FILTER (WHERE f = a) AS drawn,
        count(*) FILTER (WHERE f < a) AS lost, sum(f) AS goals_for, sum(a) AS goals_against FROM s GROUP BY ALL)
SELECT league, season, row_number() OVER (PARTITION BY league, season ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC, team) AS rank,
  team, played, won, drawn, lost, goals_for, goals_against, goals_for - goals_against AS goal_difference, 3 * won + drawn AS points FROM t
