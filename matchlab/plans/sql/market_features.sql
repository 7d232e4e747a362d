-- Per match: sample sd of each outcome's odds across four feeds, entropy of the implied probabilities, favourite.
WITH m0 AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
m AS (SELECT * EXCLUDE (id, date), id AS match_id,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS match_date FROM m0),
p AS (SELECT match_id, b365h, bwh, maxh, avgh, b365d, bwd, maxd, avgd, b365a, bwa, maxa, avga,
        list_filter([implied_prob_h, implied_prob_d, implied_prob_a], lambda v: v IS NOT NULL) AS ps,
        implied_prob_h AS ph, implied_prob_d AS pd, implied_prob_a AS pa FROM m),
q AS (SELECT *, list_sum(ps) AS tot FROM p)
SELECT match_id,
  list_stddev_samp(list_filter([b365h, bwh, maxh, avgh], lambda v: v IS NOT NULL)) AS spread_h,
  list_stddev_samp(list_filter([b365d, bwd, maxd, avgd], lambda v: v IS NOT NULL)) AS spread_d,
  list_stddev_samp(list_filter([b365a, bwa, maxa, avga], lambda v: v IS NOT NULL)) AS spread_a,
  CASE WHEN len(ps) = 0 OR tot = 0 THEN 0.0
       ELSE -list_sum(list_transform(ps, lambda v: greatest(v / tot, 1e-9) * ln(greatest(v / tot, 1e-9)))) END AS market_entropy,
  CASE WHEN ph = greatest(ph, pd, pa) THEN 'H' WHEN pd = greatest(ph, pd, pa) THEN 'D'
       WHEN pa = greatest(ph, pd, pa) THEN 'A' END AS favourite
FROM q
