-- 0-based position of each current match by date (nulls last), then id.
WITH m0 AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
m AS (SELECT * EXCLUDE (id, date), id AS match_id,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS match_date FROM m0)
SELECT match_id, CAST(row_number() OVER (ORDER BY match_date ASC NULLS LAST, match_id) - 1 AS BIGINT) AS position FROM m
