-- Five walk-forward folds: with m = n div 6, fold i tests n-(6-i)m .. n-(5-i)m-1 and trains on all before.
WITH m0 AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
m AS (SELECT * EXCLUDE (id, date), id AS match_id,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS match_date FROM m0),
p AS (SELECT match_id, row_number() OVER (ORDER BY match_date ASC NULLS LAST, match_id) - 1 AS pos FROM m),
n AS (SELECT count(*) AS n, count(*) // 6 AS k FROM m),
f AS (SELECT unnest(range(1, 6)) AS fold)
SELECT CAST(f.fold AS INT) AS fold, p.match_id,
       CASE WHEN p.pos >= n.n - (6 - f.fold) * n.k THEN 'test' ELSE 'train' END AS role
FROM p, n, f WHERE p.pos < n.n - (5 - f.fold) * n.k
