-- Per current match: shots-on-target difference, total goals, goal difference, goals by half.
WITH m0 AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
m AS (SELECT * EXCLUDE (id, date), id AS match_id,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS match_date FROM m0)
SELECT match_id, hst - ast AS sot_diff, fthg + ftag AS total_goals, fthg - ftag AS goal_diff,
       hthg + htag AS first_half_goals, fthg + ftag - hthg - htag AS second_half_goals
FROM m
