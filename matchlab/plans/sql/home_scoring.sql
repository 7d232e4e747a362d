-- Mean home goals per home team and the unweighted mean of those means.
WITH m0 AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
m AS (SELECT * EXCLUDE (id, date), id AS match_id,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS match_date FROM m0),
t AS (SELECT home_team, avg(fthg) AS home_goals_avg FROM m GROUP BY home_team)
SELECT home_team, home_goals_avg, (SELECT avg(home_goals_avg) FROM t) AS league_avg FROM t
