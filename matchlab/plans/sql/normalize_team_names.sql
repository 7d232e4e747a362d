-- Each distinct club spelling per source table with its canonical name.
WITH raw AS (
  SELECT DISTINCT 'matches' AS source_table, 'results' AS src, home_team AS raw_name FROM matches WHERE home_team IS NOT NULL
  UNION SELECT 'matches', 'results', away_team FROM matches WHERE away_team IS NOT NULL
  UNION SELECT 'match_events', 'events', team_name FROM match_events WHERE team_name IS NOT NULL
  UNION SELECT 'players', 'fantasy', team FROM players WHERE team IS NOT NULL),
allc AS (SELECT alias, count(DISTINCT canonical) AS n, min(canonical) AS c FROM team_aliases GROUP BY alias),
own AS (SELECT alias, source, count(DISTINCT canonical) AS n, min(canonical) AS c FROM team_aliases GROUP BY alias, source)
SELECT r.source_table, r.raw_name,
  COALESCE(CASE WHEN a.n = 1 THEN a.c WHEN o.n = 1 THEN o.c END, r.raw_name) AS canonical
FROM raw r LEFT JOIN allc a ON a.alias = r.raw_name LEFT JOIN own o ON o.alias = r.raw_name AND o.source = r.src
