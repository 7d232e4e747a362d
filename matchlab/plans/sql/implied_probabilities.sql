-- Margin-free probabilities from b365 odds; null unless all three are positive.
WITH m0 AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
m AS (SELECT * EXCLUDE (id, date), id AS match_id,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS match_date FROM m0),
r AS (SELECT match_id, b365h > 0 AND b365d > 0 AND b365a > 0 AS ok, 1 / b365h AS rh, 1 / b365d AS rd, 1 / b365a AS ra FROM m)
SELECT match_id,
  CASE WHEN ok THEN rh / (rh + rd + ra) END AS prob_h, CASE WHEN ok THEN rd / (rh + rd + ra) END AS prob_d,
  CASE WHEN ok THEN ra / (rh + rd + ra) END AS prob_a, CASE WHEN ok THEN rh + rd + ra END AS overround
FROM r
