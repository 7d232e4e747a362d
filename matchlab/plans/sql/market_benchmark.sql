-- Confusion matrix of the market favourite (highest implied probability, ties H, D, A) and its accuracy.
WITH m AS (SELECT * EXCLUDE (id), id AS match_id FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
r AS (SELECT ftr AS actual,
        CASE WHEN implied_prob_h = greatest(implied_prob_h, implied_prob_d, implied_prob_a) THEN 'H'
             WHEN implied_prob_d = greatest(implied_prob_h, implied_prob_d, implied_prob_a) THEN 'D'
             WHEN implied_prob_a = greatest(implied_prob_h, implied_prob_d, implied_prob_a) THEN 'A' END AS predicted
      FROM m WHERE implied_prob_h IS NOT NULL OR implied_prob_d IS NOT NULL OR implied_prob_a IS NOT NULL),
g AS (SELECT a.v AS actual, p.v AS predicted FROM (VALUES ('H'), ('D'), ('A')) a(v), (VALUES ('H'), ('D'), ('A')) p(v))
SELECT g.actual, g.predicted, (SELECT count(*) FROM r WHERE r.actual = g.actual AND r.predicted = g.predicted) AS n,
       (SELECT avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END) FROM r) AS accuracy
FROM g
