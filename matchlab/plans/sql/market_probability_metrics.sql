-- Clipped log loss, Brier score, means, sums and overestimate ratio of the home forecast.
WITH m AS (SELECT * EXCLUDE (id), id AS match_id FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
f AS (SELECT implied_prob_h / (implied_prob_h + implied_prob_d + implied_prob_a) AS p, CASE WHEN ftr = 'H' THEN 1 ELSE 0 END AS y
      FROM m WHERE implied_prob_h IS NOT NULL AND implied_prob_d IS NOT NULL AND implied_prob_a IS NOT NULL)
SELECT count(*) AS n,
  -avg(y * ln(least(greatest(p, 1e-15), 1 - 1e-15)) + (1 - y) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15))) AS log_loss,
  avg((p - y) * (p - y)) AS brier, avg(p) AS mean_p, avg(y) AS rate, sum(p) AS sum_p, CAST(sum(y) AS DOUBLE) AS sum_y,
  sum(p) / greatest(sum(y), 1) AS overestimate_ratio
FROM f
