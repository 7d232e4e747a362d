-- Per shot: completed passes and distinct players of its team in the 60 seconds before it.
WITH e AS (SELECT DISTINCT *, 60 * COALESCE(minute, 0) + COALESCE(second, 0) AS t FROM match_events),
s AS (SELECT * FROM e WHERE is_shot),
w AS (
  SELECT s.id,
    (SELECT COUNT(*) FROM e o WHERE o.match_id = s.match_id AND o.team_name = s.team_name
        AND o.t BETWEEN s.t - 60 AND s.t - 1 AND o.event_type = 'Pass' AND o.outcome = 'Successful') AS passes,
    (SELECT COUNT(DISTINCT o.player_id) FROM e o WHERE o.match_id = s.match_id AND o.team_name = s.team_name
        AND o.t BETWEEN s.t - 60 AND s.t - 1) AS players
  FROM s)
SELECT id, CAST(passes AS BIGINT) AS buildup_passes, CAST(players AS BIGINT) AS buildup_unique_players,
       CAST(players > 3 AS INT) AS buildup_decentralized
FROM w
