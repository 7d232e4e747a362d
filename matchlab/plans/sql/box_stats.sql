-- Per gameweek: quartiles (linear), whiskers at 1.5 IQR, and rows outside the whiskers.
WITH h AS (SELECT DISTINCT * FROM player_history),
q AS (SELECT gameweek, quantile_cont(total_points, 0.25) AS q1, quantile_cont(total_points, 0.5) AS median,
             quantile_cont(total_points, 0.75) AS q3 FROM h GROUP BY gameweek),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
w AS (SELECT f.gameweek, min(CASE WHEN total_points BETWEEN lo AND hi THEN total_points END) AS lo_w,
             max(CASE WHEN total_points BETWEEN lo AND hi THEN total_points END) AS hi_w,
             count(*) FILTER (WHERE NOT total_points BETWEEN lo AND hi) AS outliers
      FROM h JOIN f USING (gameweek) GROUP BY f.gameweek)
SELECT f.gameweek, f.q1, f.median, f.q3, CAST(w.lo_w AS DOUBLE) AS lo_whisker, CAST(w.hi_w AS DOUBLE) AS hi_whisker, w.outliers
FROM f JOIN w USING (gameweek)
