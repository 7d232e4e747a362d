-- Per shot: distinct other-team events in the same match minute within 10 units on both axes.
WITH e AS (SELECT DISTINCT * FROM match_events),
s AS (SELECT * FROM e WHERE is_shot)
SELECT s.id,
  CAST((SELECT COUNT(*) FROM e o
        WHERE s.team_name IS NOT NULL AND s.x IS NOT NULL AND s.y IS NOT NULL
          AND o.match_id = s.match_id AND o.minute = s.minute
          AND o.team_name IS NOT NULL AND o.team_name <> s.team_name
          AND o.x IS NOT NULL AND o.y IS NOT NULL
          AND abs(o.x - s.x) < 10 AND abs(o.y - s.y) < 10) AS BIGINT) AS defensive_pressure
FROM s
