-- The ten player-team pairs with the most non-goal shots.
WITH s AS (SELECT DISTINCT * FROM match_events WHERE is_shot),
m AS (SELECT player_name, team_name, COUNT(*) AS misses FROM s
      WHERE NOT COALESCE(is_goal, FALSE) AND player_name IS NOT NULL AND team_name IS NOT NULL
      GROUP BY player_name, team_name)
SELECT CAST(row_number() OVER (ORDER BY misses DESC, player_name, team_name) AS INT) AS rank,
       player_name, team_name, CAST(misses AS BIGINT) AS misses
FROM m ORDER BY misses DESC, player_name, team_name LIMIT 10
