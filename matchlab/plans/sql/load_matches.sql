-- One current row per match, id renamed match_id and the day-first date parsed.
WITH m0 AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
m AS (SELECT * EXCLUDE (id, date), id AS match_id,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS match_date FROM m0)
SELECT match_id, league, season, match_date, time, home_team, away_team, referee, fthg, ftag, ftr, hthg, htag, htr,
       total_goals, goal_diff, hs, as_, hst, ast, hf, af, hc, ac, hy, ay, hr, ar, b365h, b365d, b365a, bwh, bwd, bwa,
       maxh, maxd, maxa, avgh, avgd, avga, implied_prob_h, implied_prob_d, implied_prob_a, updated_at
FROM m
