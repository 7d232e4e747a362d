WITH touches AS (
    SELECT DISTINCT id, match_id, period, minute, second, team_name, player_id, event_type, outcome, is_shot, is_goal
    FROM match_events WHERE is_touch AND team_name IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN lag(team_name) OVER w = team_name THEN 0 ELSE 1 END AS starts
    FROM touches WINDOW w AS (PARTITION BY match_id, period ORDER BY minute, second, id)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY match_id, period ORDER BY minute, second, id) AS run FROM marked
)
SELECT first(id ORDER BY minute, second, id) AS first_event_id, last(id ORDER BY minute, second, id) AS last_event_id,
       match_id, period, team_name, count(*) AS touches,
       count(*) FILTER (WHERE event_type = 'Pass' AND outcome = 'Successful') AS completed_passes,
       count(DISTINCT player_id) AS players, count(*) FILTER (WHERE is_shot) AS shots, count(*) FILTER (WHERE is_goal) AS goals,
       max(60 * minute + second) - min(60 * minute + second) AS seconds
FROM numbered GROUP BY match_id, period, run, team_name
