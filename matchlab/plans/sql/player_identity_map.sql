-- Brute force within each club: every event player against every fantasy player, first tier wins,
-- ties by shared lower-case words then lowest fantasy id.
WITH e AS (SELECT DISTINCT * FROM match_events),
ep0 AS (SELECT player_id, arg_min({'n': player_name, 't': team_name}, (match_id, id))
                FILTER (WHERE player_name IS NOT NULL AND player_name <> '') AS first_seen
        FROM e WHERE player_id IS NOT NULL GROUP BY player_id),
ep AS (SELECT player_id, first_seen.n AS name, first_seen.t AS team_name FROM ep0),
allc AS (SELECT alias, count(DISTINCT canonical) AS n, min(canonical) AS c FROM team_aliases GROUP BY alias),
own AS (SELECT alias, source, count(DISTINCT canonical) AS n, min(canonical) AS c FROM team_aliases GROUP BY alias, source),
epc AS (SELECT ep.*, COALESCE(CASE WHEN a.n = 1 THEN a.c WHEN o.n = 1 THEN o.c END, ep.team_name) AS club
        FROM ep LEFT JOIN allc a ON a.alias = ep.team_name LEFT JOIN own o ON o.alias = ep.team_name AND o.source = 'events'),
p AS (SELECT DISTINCT * FROM players),
fp AS (SELECT p.id AS fpl_id, p.web_name, p.second_name, trim(p.first_name || ' ' || p.second_name) AS fullname,
              COALESCE(CASE WHEN a.n = 1 THEN a.c WHEN o.n = 1 THEN o.c END, p.team) AS club
       FROM p LEFT JOIN allc a ON a.alias = p.team LEFT JOIN own o ON o.alias = p.team AND o.source = 'fantasy'),
pairs AS (SELECT epc.player_id, epc.name, epc.club, fp.fpl_id, fp.fullname,
            CASE WHEN fp.fullname = epc.name THEN 1 WHEN fp.web_name = epc.name THEN 2 WHEN lower(fp.fullname) = lower(epc.name) THEN 3
                 WHEN fp.second_name <> '' AND contains(epc.name, fp.second_name) THEN 4
                 WHEN contains(fp.fullname, epc.name) OR (fp.fullname <> '' AND contains(epc.name, fp.fullname)) THEN 5 END AS tier,
            len(list_intersect(list_distinct(list_filter(string_split_regex(lower(epc.name), '\s+'), lambda w: w <> '')),
                               list_distinct(list_filter(string_split_regex(lower(fp.fullname), '\s+'), lambda w: w <> '')))) AS shared
          FROM epc JOIN fp ON fp.club = epc.club WHERE epc.name IS NOT NULL AND epc.name <> ''),
best AS (SELECT * FROM pairs WHERE tier IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY tier, shared DESC, fpl_id) = 1)
SELECT player_id, fpl_id, CAST(tier AS INT) AS tier, name AS whoscored_name, fullname AS fpl_full_name, club AS team FROM best
