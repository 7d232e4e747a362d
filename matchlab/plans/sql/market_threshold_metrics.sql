-- Confusion counts and scores of the home forecast at p >= 0.5.
WITH m AS (SELECT * EXCLUDE (id), id AS match_id FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
f AS (SELECT implied_prob_h / (implied_prob_h + implied_prob_d + implied_prob_a) AS p, CASE WHEN ftr = 'H' THEN 1 ELSE 0 END AS y
      FROM m WHERE implied_prob_h IS NOT NULL AND implied_prob_d IS NOT NULL AND implied_prob_a IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE p < 0.5 AND y = 0) AS tn, count(*) FILTER (WHERE p >= 0.5 AND y = 0) AS fp,
             count(*) FILTER (WHERE p < 0.5 AND y = 1) AS fn, count(*) FILTER (WHERE p >= 0.5 AND y = 1) AS tp FROM f),
s AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS prec,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS rec FROM c)
SELECT tn, fp, fn, tp, (tn + tp) / (tn + fp + fn + tp) AS accuracy, prec AS precision, rec AS recall,
  CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0.0 END AS f1,
  (tn + fp) / (tn + fp + fn + tp) AS baseline_accuracy
FROM s
