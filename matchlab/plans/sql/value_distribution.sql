-- Count and share of each non-null value of the main categorical columns.
WITH m AS (SELECT * EXCLUDE (id), id AS match_id FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
e AS (SELECT DISTINCT * FROM match_events), p AS (SELECT DISTINCT * FROM players),
v AS (SELECT 'ftr' AS column_name, ftr AS value FROM m UNION ALL SELECT 'outcome', outcome FROM e
      UNION ALL SELECT 'event_type', event_type FROM e UNION ALL SELECT 'position', position FROM p
      UNION ALL SELECT 'status', status FROM p),
c AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, n, n / sum(n) OVER (PARTITION BY column_name) AS share FROM c
