-- The 20 web names with the most summed gameweek points, ties by name.
WITH h AS (SELECT DISTINCT * FROM player_history),
s AS (SELECT web_name, CAST(sum(total_points) AS BIGINT) AS points FROM h GROUP BY web_name),
r AS (SELECT *, row_number() OVER (ORDER BY points DESC, web_name) AS rank FROM s)
SELECT CAST(rank AS INT) AS rank, web_name, points FROM r WHERE rank <= 20
