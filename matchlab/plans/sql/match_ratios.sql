-- Per match: home share of shots and of corners (null when both are 0), and yellows plus 3 x reds.
WITH m AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT id AS match_id,
  CASE WHEN hs + as_ <> 0 THEN CAST(hs AS DOUBLE) / (hs + as_) END AS shots_ratio,
  CASE WHEN hc + ac <> 0 THEN CAST(hc AS DOUBLE) / (hc + ac) END AS corner_ratio,
  hy + ay + 3 * (hr + ar) AS card_intensity
FROM m
