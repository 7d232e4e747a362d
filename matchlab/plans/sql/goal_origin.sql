-- Goals by origin; buckets may overlap; only origins with goals.
WITH g AS (SELECT DISTINCT * FROM match_events WHERE is_goal),
c AS (SELECT COUNT(*) FILTER (WHERE NOT COALESCE(contains(qualifiers, 'SetPiece'), FALSE)) AS open_play,
             COUNT(*) FILTER (WHERE contains(qualifiers, 'FromCorner')) AS corner,
             COUNT(*) FILTER (WHERE contains(qualifiers, 'Penalty')) AS penalty,
             COUNT(*) FILTER (WHERE contains(qualifiers, 'SetPiece')) AS sp FROM g),
l AS (SELECT 'open_play' AS origin, open_play AS goals FROM c
      UNION ALL SELECT 'corner', corner FROM c
      UNION ALL SELECT 'penalty', penalty FROM c
      UNION ALL SELECT 'other', GREATEST(sp - corner - penalty, 0) FROM c)
SELECT origin, CAST(goals AS BIGINT) AS goals FROM l WHERE goals > 0
