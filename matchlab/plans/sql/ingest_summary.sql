-- Per kind: distinct payloads, failed (bad status, invalid JSON, no list), empty lists and elements yielded.
WITH p AS (SELECT * FROM api_payloads QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY fetched_at DESC) = 1),
v AS (SELECT payload_id, kind, http_status,
        CASE WHEN http_status = 200 AND json_valid(body) AND body <> '' THEN
          CASE WHEN json_type(body) = 'ARRAY' THEN CAST(body AS JSON)
               WHEN json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.' || kind)) = 'ARRAY'
               THEN json_extract(body, '$.' || kind) END END AS items
      FROM p)
SELECT kind, count(*) AS payloads, count(*) FILTER (WHERE items IS NULL) AS failed,
  count(*) FILTER (WHERE json_array_length(items) = 0) AS empty,
  CAST(COALESCE(sum(json_array_length(items)), 0) AS BIGINT) AS rows
FROM v GROUP BY kind
