-- Per statistic: distinct players more than three population sds from the mean (nulls as 0).
WITH p AS (SELECT DISTINCT * FROM players)
SELECT 'total_points' AS column_name, (SELECT CASE WHEN stddev_pop(COALESCE(total_points, 0)) = 0 THEN 0 ELSE count(*) FILTER (WHERE abs((COALESCE(total_points, 0) - (SELECT avg(COALESCE(total_points, 0)) FROM p)) / (SELECT stddev_pop(COALESCE(total_points, 0)) FROM p)) > 3) END FROM p) AS outliers
UNION ALL SELECT 'minutes' AS column_name, (SELECT CASE WHEN stddev_pop(COALESCE(minutes, 0)) = 0 THEN 0 ELSE count(*) FILTER (WHERE abs((COALESCE(minutes, 0) - (SELECT avg(COALESCE(minutes, 0)) FROM p)) / (SELECT stddev_pop(COALESCE(minutes, 0)) FROM p)) > 3) END FROM p) AS outliers
UNION ALL SELECT 'goals_scored' AS column_name, (SELECT CASE WHEN stddev_pop(COALESCE(goals_scored, 0)) = 0 THEN 0 ELSE count(*) FILTER (WHERE abs((COALESCE(goals_scored, 0) - (SELECT avg(COALESCE(goals_scored, 0)) FROM p)) / (SELECT stddev_pop(COALESCE(goals_scored, 0)) FROM p)) > 3) END FROM p) AS outliers
UNION ALL SELECT 'assists' AS column_name, (SELECT CASE WHEN stddev_pop(COALESCE(assists, 0)) = 0 THEN 0 ELSE count(*) FILTER (WHERE abs((COALESCE(assists, 0) - (SELECT avg(COALESCE(assists, 0)) FROM p)) / (SELECT stddev_pop(COALESCE(assists, 0)) FROM p)) > 3) END FROM p) AS outliers
UNION ALL SELECT 'bps' AS column_name, (SELECT CASE WHEN stddev_pop(COALESCE(bps, 0)) = 0 THEN 0 ELSE count(*) FILTER (WHERE abs((COALESCE(bps, 0) - (SELECT avg(COALESCE(bps, 0)) FROM p)) / (SELECT stddev_pop(COALESCE(bps, 0)) FROM p)) > 3) END FROM p) AS outliers
UNION ALL SELECT 'price' AS column_name, (SELECT CASE WHEN stddev_pop(COALESCE(price, 0)) = 0 THEN 0 ELSE count(*) FILTER (WHERE abs((COALESCE(price, 0) - (SELECT avg(COALESCE(price, 0)) FROM p)) / (SELECT stddev_pop(COALESCE(price, 0)) FROM p)) > 3) END FROM p) AS outliers
UNION ALL SELECT 'xG' AS column_name, (SELECT CASE WHEN stddev_pop(COALESCE(xG, 0)) = 0 THEN 0 ELSE count(*) FILTER (WHERE abs((COALESCE(xG, 0) - (SELECT avg(COALESCE(xG, 0)) FROM p)) / (SELECT stddev_pop(COALESCE(xG, 0)) FROM p)) > 3) END FROM p) AS outliers
