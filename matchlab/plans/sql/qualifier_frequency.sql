-- Occurrences of every tag name over all distinct events, ranked.
WITH e AS (SELECT DISTINCT * FROM match_events),
n AS (SELECT unnest(CASE WHEN json_valid(qualifiers) AND json_type(qualifiers::JSON) = 'ARRAY' THEN list_filter(json_extract_string(qualifiers, '$[*].type.displayName'), lambda n: n IS NOT NULL AND n <> '') ELSE []::VARCHAR[] END) AS name FROM e),
c AS (SELECT name, COUNT(*) AS occurrences FROM n GROUP BY name)
SELECT name, CAST(occurrences AS BIGINT) AS occurrences,
       CAST(row_number() OVER (ORDER BY occurrences DESC, name) AS INT) AS rank
FROM c
