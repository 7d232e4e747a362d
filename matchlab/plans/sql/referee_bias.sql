-- Per referee text over all current matches: count, home-win share, mean(ay) - mean(hy).
WITH m0 AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
m AS (SELECT * EXCLUDE (id, date), id AS match_id,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS match_date FROM m0)
SELECT referee, count(*) AS matches, avg(CASE WHEN ftr = 'H' THEN 1.0 ELSE 0.0 END) AS home_win_rate,
       avg(ay) - avg(hy) AS home_bias
FROM m WHERE referee IS NOT NULL GROUP BY referee
