-- Per decile bin of the forecast (edges: exact percentiles, duplicates merged, right-closed): n, mean p, home-win rate.
WITH m AS (SELECT * EXCLUDE (id), id AS match_id FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
f AS (SELECT implied_prob_h / (implied_prob_h + implied_prob_d + implied_prob_a) AS p, CASE WHEN ftr = 'H' THEN 1 ELSE 0 END AS y
      FROM m WHERE implied_prob_h IS NOT NULL AND implied_prob_d IS NOT NULL AND implied_prob_a IS NOT NULL),
e AS (SELECT list_distinct(quantile_cont(p, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])) AS edges FROM f),
es AS (SELECT list_sort(edges) AS edges FROM e),
b AS (SELECT f.p, f.y, CAST(greatest(len(list_filter(es.edges, lambda x: x < f.p)) - 1, 0) AS INT) AS bin FROM f, es)
SELECT bin, count(*) AS n, avg(p) AS mean_p, avg(y) AS rate FROM b GROUP BY bin
