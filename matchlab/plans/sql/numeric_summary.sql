-- Mean, median and max of player statistics over distinct rows.
WITH p AS (SELECT DISTINCT * FROM players)
SELECT 'total_points' AS column_name, avg(total_points) AS mean, CAST(median(total_points) AS DOUBLE) AS median, CAST(max(total_points) AS DOUBLE) AS max FROM p
UNION ALL SELECT 'minutes', avg(minutes), median(minutes), max(minutes) FROM p
UNION ALL SELECT 'goals_scored', avg(goals_scored), median(goals_scored), max(goals_scored) FROM p
UNION ALL SELECT 'assists', avg(assists), median(assists), max(assists) FROM p
UNION ALL SELECT 'price', avg(price), median(price), max(price) FROM p
UNION ALL SELECT 'xG', avg(xG), median(xG), max(xG) FROM p
UNION ALL SELECT 'xA', avg(xA), median(xA), max(xA) FROM p
