-- Player and match rows from the latest successful fetch of each usable page.
WITH p AS (SELECT * FROM api_payloads WHERE http_status = 200 QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY fetched_at DESC) = 1),
v AS (SELECT payload_id, kind, http_status,
        CASE WHEN http_status = 200 AND json_valid(body) AND body <> '' THEN
          CASE WHEN json_type(body) = 'ARRAY' THEN CAST(body AS JSON)
               WHEN json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.' || kind)) = 'ARRAY'
               THEN json_extract(body, '$.' || kind) END END AS items
      FROM p),
e AS (SELECT kind, payload_id, unnest(json_extract(items, '$[*]')) AS e FROM v
      WHERE kind IN ('players', 'matches') AND items IS NOT NULL)
SELECT kind, payload_id, CAST(e->>'id' AS BIGINT) AS item_id,
  CASE WHEN kind = 'players' THEN concat_ws(' ', e->>'first_name', e->>'second_name')
       ELSE concat_ws(' v ', e->>'home_team', e->>'away_team') END AS name,
  CASE WHEN kind = 'players' THEN e->>'team' END AS team
FROM e
