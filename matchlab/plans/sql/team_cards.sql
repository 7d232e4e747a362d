-- Yellow, red and total cards per fantasy team over distinct player rows.
WITH p AS (SELECT DISTINCT * FROM players)
SELECT team, CAST(sum(yellow_cards) AS BIGINT) AS yellow, CAST(sum(red_cards) AS BIGINT) AS red,
       CAST(sum(yellow_cards) + sum(red_cards) AS BIGINT) AS total
FROM p GROUP BY team
