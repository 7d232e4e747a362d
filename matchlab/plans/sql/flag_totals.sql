-- Per tag token: distinct events, shots and goals whose raw tag text contains it.
WITH e AS (SELECT DISTINCT * FROM match_events),
t AS (SELECT * FROM (VALUES ('Head'), ('RightFoot'), ('LeftFoot'), ('BigChance'), ('FastBreak'),
                            ('FromCorner'), ('Penalty'), ('SetPiece')) v(flag))
SELECT t.flag,
       CAST(COUNT(e.id) AS BIGINT) AS events,
       CAST(COUNT(e.id) FILTER (WHERE e.is_shot) AS BIGINT) AS shots,
       CAST(COUNT(e.id) FILTER (WHERE e.is_goal) AS BIGINT) AS goals
FROM t LEFT JOIN e ON contains(e.qualifiers, t.flag)
GROUP BY t.flag
