-- Per-90 rates of distinct players with more than 1000 minutes; numeric text read as numbers, else 0.
WITH p AS (SELECT DISTINCT * FROM players WHERE minutes > 1000)
SELECT id, goals_scored / (minutes / 90.0) AS goals_scored_p90, assists / (minutes / 90.0) AS assists_p90,
  clean_sheets / (minutes / 90.0) AS clean_sheets_p90, bps / (minutes / 90.0) AS bps_p90,
  COALESCE(xG, 0) / (minutes / 90.0) AS xG_p90, COALESCE(xA, 0) / (minutes / 90.0) AS xA_p90,
  COALESCE(TRY_CAST(influence AS DOUBLE), 0) / (minutes / 90.0) AS influence_p90,
  COALESCE(TRY_CAST(creativity AS DOUBLE), 0) / (minutes / 90.0) AS creativity_p90,
  COALESCE(TRY_CAST(threat AS DOUBLE), 0) / (minutes / 90.0) AS threat_p90
FROM p
