-- Event counts over a 50 x 50 grid over the data's own x and y range.
WITH e AS (SELECT DISTINCT * FROM match_events WHERE x IS NOT NULL AND y IS NOT NULL),
r AS (SELECT MIN(x) AS x0, MAX(x) AS x1, MIN(y) AS y0, MAX(y) AS y1 FROM e),
b AS (SELECT CAST(CASE WHEN x1 = x0 THEN 0 ELSE LEAST(floor((x - x0) * 50 / (x1 - x0)), 49) END AS INT) AS bx,
             CAST(CASE WHEN y1 = y0 THEN 0 ELSE LEAST(floor((y - y0) * 50 / (y1 - y0)), 49) END AS INT) AS "by"
      FROM e, r)
SELECT bx, "by", CAST(COUNT(*) AS BIGINT) AS n FROM b GROUP BY bx, "by"
