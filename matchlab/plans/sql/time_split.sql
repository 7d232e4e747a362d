-- Located distinct shots ordered by match date (nulls and unknown matches last), match id, shot id;
-- the first floor(0.8 n) train.
WITH s AS (SELECT DISTINCT * FROM match_events WHERE is_shot AND x IS NOT NULL AND y IS NOT NULL),
m0 AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
m AS (SELECT id AS match_id, CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS match_date FROM m0),
o AS (SELECT s.id, row_number() OVER (ORDER BY m.match_date ASC NULLS LAST, s.match_id, s.id) - 1 AS pos
      FROM s LEFT JOIN m ON m.match_id = s.match_id)
SELECT id, CASE WHEN pos < floor(0.8 * (SELECT count(*) FROM o)) THEN 'train' ELSE 'test' END AS split FROM o
