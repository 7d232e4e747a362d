-- AUC of the margin-free home forecast: pairwise wins of positives over negatives, ties half.
WITH m AS (SELECT * EXCLUDE (id), id AS match_id FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
f AS (SELECT implied_prob_h / (implied_prob_h + implied_prob_d + implied_prob_a) AS p, CASE WHEN ftr = 'H' THEN 1 ELSE 0 END AS y
      FROM m WHERE implied_prob_h IS NOT NULL AND implied_prob_d IS NOT NULL AND implied_prob_a IS NOT NULL),
pos AS (SELECT p FROM f WHERE y = 1), neg AS (SELECT p FROM f WHERE y = 0)
SELECT CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0 THEN
  (SELECT sum(CASE WHEN pos.p > neg.p THEN 1.0 WHEN pos.p = neg.p THEN 0.5 ELSE 0.0 END) FROM pos, neg)
  / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc
