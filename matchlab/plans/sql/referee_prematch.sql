-- Per match: the referee's earlier record, with cold-start values for a first match or no referee.
WITH m0 AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
m AS (SELECT * EXCLUDE (id, date), id AS match_id,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS match_date FROM m0),
r AS (SELECT match_id, referee, count(*) OVER w AS k,
        avg(CASE WHEN ftr = 'H' THEN 1.0 ELSE 0.0 END) OVER w AS hw,
        avg(fthg + ftag) OVER w AS goals, avg(ay - hy) OVER w AS bias
      FROM m
      WINDOW w AS (PARTITION BY referee ORDER BY match_date ASC NULLS LAST, match_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT match_id,
  CASE WHEN referee IS NOT NULL AND k > 0 THEN hw ELSE 0.0 END AS ref_home_win_rate_pre,
  CASE WHEN referee IS NOT NULL AND k > 0 THEN goals ELSE (SELECT avg(fthg + ftag) FROM m) END AS ref_avg_total_goals_pre,
  CASE WHEN referee IS NOT NULL AND k > 0 THEN CAST(bias AS DOUBLE) ELSE 0.0 END AS ref_card_bias_pre
FROM r
