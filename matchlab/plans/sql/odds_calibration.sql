-- Home-win rate over ten equal-width right-closed bins of 1 / b365h.
WITH m AS (SELECT * EXCLUDE (id), id AS match_id FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
v AS (SELECT 1 / b365h AS v, CASE WHEN ftr = 'H' THEN 1 ELSE 0 END AS y FROM m WHERE b365h IS NOT NULL),
r AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 10 AS w FROM v),
b AS (SELECT v.y, r.lo, r.w, CASE WHEN r.hi = r.lo THEN 0 ELSE
        CAST(len(list_filter([r.lo + i * r.w FOR i IN range(1, 10)], lambda e: e < v.v)) AS INT) END AS bin
      FROM v, r)
SELECT bin, lo + (bin + 0.5) * w AS midpoint, count(*) AS n, avg(y) AS home_win_rate FROM b GROUP BY bin, lo, w
