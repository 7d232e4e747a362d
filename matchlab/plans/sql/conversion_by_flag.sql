-- Goal rate of shots with and without each exact-name flag, and overall.
WITH s AS (SELECT DISTINCT * FROM match_events WHERE is_shot),
q AS (SELECT id, CAST(COALESCE(is_goal, FALSE) AS INT) AS g, CASE WHEN json_valid(qualifiers) AND json_type(qualifiers::JSON) = 'ARRAY' THEN list_filter(json_extract_string(qualifiers, '$[*].type.displayName'), lambda n: n IS NOT NULL AND n <> '') ELSE []::VARCHAR[] END AS names FROM s),
t AS (SELECT * FROM (VALUES ('BigChance'), ('Head'), ('RightFoot'), ('LeftFoot'), ('FastBreak'),
                            ('FromCorner'), ('Penalty'), ('Volley'), ('FirstTouch'), ('SetPiece')) v(flag))
SELECT t.flag,
       CAST(COUNT(*) FILTER (WHERE list_contains(q.names, t.flag)) AS BIGINT) AS shots_with,
       AVG(q.g) FILTER (WHERE list_contains(q.names, t.flag)) AS rate_with,
       CAST(COUNT(*) FILTER (WHERE NOT list_contains(q.names, t.flag)) AS BIGINT) AS shots_without,
       AVG(q.g) FILTER (WHERE NOT list_contains(q.names, t.flag)) AS rate_without,
       AVG(q.g) AS overall_rate
FROM t CROSS JOIN q GROUP BY t.flag
