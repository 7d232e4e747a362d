-- Cell values by five rounds of replacing them all at once, then each player's gains over completed passes.
WITH RECURSIVE e AS (SELECT DISTINCT id, player_id, event_type, outcome, x, y, end_x, end_y, is_shot, is_goal FROM match_events),
a AS (SELECT player_id, least(floor(x * 16 / 100), 15) * 8 + least(floor(y * 8 / 100), 7) AS s, COALESCE(is_shot, false) AS shot,
        CASE WHEN NOT COALESCE(is_shot, false) AND outcome = 'Successful' AND end_x BETWEEN 0 AND 100 AND end_y BETWEEN 0 AND 100
             THEN least(floor(end_x * 16 / 100), 15) * 8 + least(floor(end_y * 8 / 100), 7) END AS t,
        CASE WHEN is_shot AND is_goal THEN 1 ELSE 0 END AS goal
      FROM e WHERE x BETWEEN 0 AND 100 AND y BETWEEN 0 AND 100 AND (is_shot OR event_type = 'Pass')),
v AS (SELECT 0 AS step, s, 0.0::DOUBLE AS value FROM (SELECT DISTINCT s FROM a)
      UNION ALL
      SELECT any_value(v.step) + 1, a.s, (sum(a.goal) + sum(COALESCE(w.value, 0))) / count(*)
      FROM a JOIN v ON v.s = a.s LEFT JOIN v AS w ON w.s = a.t WHERE v.step < 5 GROUP BY a.s),
f AS (SELECT s, value FROM v WHERE step = 5)
SELECT player_id, count(*) AS passes, sum(COALESCE(f.value, 0) - b.value) AS threat_added, sum(COALESCE(f.value, 0) - b.value) / count(*) AS threat_per_pass
FROM a JOIN f AS b ON b.s = a.s LEFT JOIN f ON f.s = a.t WHERE a.t IS NOT NULL AND player_id IS NOT NULL GROUP BY player_id
