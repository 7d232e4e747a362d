-- Every distinct event with its current match's teams, date and referee.
WITH e AS (SELECT DISTINCT * FROM match_events),
m AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT e.id, e.match_id, e.team_name, m.home_team, m.away_team,
       CASE WHEN regexp_full_match(m.date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(m.date, '%d/%m/%Y') AS DATE) END AS match_date,
       m.referee,
       CAST(COALESCE(e.team_name = m.home_team, FALSE) AS INT) AS team_is_home
FROM e LEFT JOIN m ON m.id = e.match_id
