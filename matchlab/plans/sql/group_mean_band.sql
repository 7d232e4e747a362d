-- Per (season, gameweek): n, mean and sample sd of points, and the one-sd band.
WITH h AS (SELECT DISTINCT * FROM player_history)
SELECT season, gameweek, count(*) AS n, avg(total_points) AS mean, stddev_samp(total_points) AS sd,
       avg(total_points) - stddev_samp(total_points) AS lower, avg(total_points) + stddev_samp(total_points) AS upper
FROM h GROUP BY season, gameweek
