-- Leaderboards: top 10 by reds, 15 by yellows + reds, 20 by points; ties to the lower id.
WITH p AS (SELECT DISTINCT * FROM players),
b AS (SELECT 'red' AS board, 10 AS k, id, web_name, team, CAST(red_cards AS BIGINT) AS value FROM p
      UNION ALL SELECT 'cards', 15, id, web_name, team, CAST(yellow_cards + red_cards AS BIGINT) FROM p
      UNION ALL SELECT 'points', 20, id, web_name, team, CAST(total_points AS BIGINT) FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY board ORDER BY value DESC, id) AS rank FROM b)
SELECT board, CAST(rank AS INT) AS rank, id, web_name, team, value FROM r WHERE rank <= k
