-- Percent missing per stored column of the four football tables, columns with any missing.
SELECT * FROM (
SELECT 'matches' AS table_name, 'id' AS column_name, 100.0 * count(*) FILTER (WHERE "id" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'league' AS column_name, 100.0 * count(*) FILTER (WHERE "league" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'season' AS column_name, 100.0 * count(*) FILTER (WHERE "season" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'date' AS column_name, 100.0 * count(*) FILTER (WHERE "date" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'time' AS column_name, 100.0 * count(*) FILTER (WHERE "time" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'home_team' AS column_name, 100.0 * count(*) FILTER (WHERE "home_team" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'away_team' AS column_name, 100.0 * count(*) FILTER (WHERE "away_team" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'referee' AS column_name, 100.0 * count(*) FILTER (WHERE "referee" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'fthg' AS column_name, 100.0 * count(*) FILTER (WHERE "fthg" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'ftag' AS column_name, 100.0 * count(*) FILTER (WHERE "ftag" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'ftr' AS column_name, 100.0 * count(*) FILTER (WHERE "ftr" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'hthg' AS column_name, 100.0 * count(*) FILTER (WHERE "hthg" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'htag' AS column_name, 100.0 * count(*) FILTER (WHERE "htag" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'htr' AS column_name, 100.0 * count(*) FILTER (WHERE "htr" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'total_goals' AS column_name, 100.0 * count(*) FILTER (WHERE "total_goals" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'goal_diff' AS column_name, 100.0 * count(*) FILTER (WHERE "goal_diff" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'hs' AS column_name, 100.0 * count(*) FILTER (WHERE "hs" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'as_' AS column_name, 100.0 * count(*) FILTER (WHERE "as_" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'hst' AS column_name, 100.0 * count(*) FILTER (WHERE "hst" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'ast' AS column_name, 100.0 * count(*) FILTER (WHERE "ast" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'hf' AS column_name, 100.0 * count(*) FILTER (WHERE "hf" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'af' AS column_name, 100.0 * count(*) FILTER (WHERE "af" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'hc' AS column_name, 100.0 * count(*) FILTER (WHERE "hc" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'ac' AS column_name, 100.0 * count(*) FILTER (WHERE "ac" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'hy' AS column_name, 100.0 * count(*) FILTER (WHERE "hy" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'ay' AS column_name, 100.0 * count(*) FILTER (WHERE "ay" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'hr' AS column_name, 100.0 * count(*) FILTER (WHERE "hr" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'ar' AS column_name, 100.0 * count(*) FILTER (WHERE "ar" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'b365h' AS column_name, 100.0 * count(*) FILTER (WHERE "b365h" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'b365d' AS column_name, 100.0 * count(*) FILTER (WHERE "b365d" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'b365a' AS column_name, 100.0 * count(*) FILTER (WHERE "b365a" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'bwh' AS column_name, 100.0 * count(*) FILTER (WHERE "bwh" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'bwd' AS column_name, 100.0 * count(*) FILTER (WHERE "bwd" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'bwa' AS column_name, 100.0 * count(*) FILTER (WHERE "bwa" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'maxh' AS column_name, 100.0 * count(*) FILTER (WHERE "maxh" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'maxd' AS column_name, 100.0 * count(*) FILTER (WHERE "maxd" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'maxa' AS column_name, 100.0 * count(*) FILTER (WHERE "maxa" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'avgh' AS column_name, 100.0 * count(*) FILTER (WHERE "avgh" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'avgd' AS column_name, 100.0 * count(*) FILTER (WHERE "avgd" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'avga' AS column_name, 100.0 * count(*) FILTER (WHERE "avga" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'implied_prob_h' AS column_name, 100.0 * count(*) FILTER (WHERE "implied_prob_h" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'implied_prob_d' AS column_name, 100.0 * count(*) FILTER (WHERE "implied_prob_d" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'implied_prob_a' AS column_name, 100.0 * count(*) FILTER (WHERE "implied_prob_a" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'matches' AS table_name, 'updated_at' AS column_name, 100.0 * count(*) FILTER (WHERE "updated_at" IS NULL) / count(*) AS pct_missing FROM matches
UNION ALL SELECT 'match_events' AS table_name, 'id' AS column_name, 100.0 * count(*) FILTER (WHERE "id" IS NULL) / count(*) AS pct_missing FROM match_events
UNION ALL SELECT 'match_events' AS table_name, 'match_id' AS column_name, 100.0 * count(*) FILTER (WHERE "match_id" IS NULL) / count(*) AS pct_missing FROM match_events
UNION ALL SELECT 'match_events' AS table_name, 'minute' AS column_name, 100.0 * count(*) FILTER (WHERE "minute" IS NULL) / count(*) AS pct_missing FROM match_events
UNION ALL SELECT 'match_events' AS table_name, 'second' AS column_name, 100.0 * count(*) FILTER (WHERE "second" IS NULL) / count(*) AS pct_missing FROM match_events
UNION ALL SELECT 'match_events' AS table_name, 'period' AS column_name, 100.0 * count(*) FILTER (WHERE "period" IS NULL) / count(*) AS pct_missing FROM match_events
UNION ALL SELECT 'match_events' AS table_name, 'event_type' AS column_name, 100.0 * count(*) FILTER (WHERE "event_type" IS NULL) / count(*) AS pct_missing FROM match_events
UNION ALL SELECT 'match_events' AS table_name, 'outcome' AS column_name, 100.0 * count(*) FILTER (WHERE "outcome" IS NULL) / count(*) AS pct_missing FROM match_events
UNION ALL SELECT 'match_events' AS table_name, 'team_name' AS column_name, 100.0 * count(*) FILTER (WHERE "team_name" IS NULL) / count(*) AS pct_missing FROM match_events
UNION ALL SELECT 'match_events' AS table_name, 'player_name' AS column_name, 100.0 * count(*) FILTER (WHERE "player_name" IS NULL) / count(*) AS pct_missing FROM match_events
UNION ALL SELECT 'match_events' AS table_name, 'player_id' AS column_name, 100.0 * count(*) FILTER (WHERE "player_id" IS NULL) / count(*) AS pct_missing FROM match_events
UNION ALL SELECT 'match_events' AS table_name, 'x' AS column_name, 100.0 * count(*) FILTER (WHERE "x" IS NULL) / count(*) AS pct_missing FROM match_events
UNION ALL SELECT 'match_events' AS table_name, 'y' AS column_name, 100.0 * count(*) FILTER (WHERE "y" IS NULL) / count(*) AS pct_missing FROM match_events
UNION ALL SELECT 'match_events' AS table_name, 'end_x' AS column_name, 100.0 * count(*) FILTER (WHERE "end_x" IS NULL) / count(*) AS pct_missing FROM match_events
UNION ALL SELECT 'match_events' AS table_name, 'end_y' AS column_name, 100.0 * count(*) FILTER (WHERE "end_y" IS NULL) / count(*) AS pct_missing FROM match_events
UNION ALL SELECT 'match_events' AS table_name, 'goal_mouth_y' AS column_name, 100.0 * count(*) FILTER (WHERE "goal_mouth_y" IS NULL) / count(*) AS pct_missing FROM match_events
UNION ALL SELECT 'match_events' AS table_name, 'goal_mouth_z' AS column_name, 100.0 * count(*) FILTER (WHERE "goal_mouth_z" IS NULL) / count(*) AS pct_missing FROM match_events
UNION ALL SELECT 'match_events' AS table_name, 'is_touch' AS column_name, 100.0 * count(*) FILTER (WHERE "is_touch" IS NULL) / count(*) AS pct_missing FROM match_events
UNION ALL SELECT 'match_events' AS table_name, 'is_shot' AS column_name, 100.0 * count(*) FILTER (WHERE "is_shot" IS NULL) / count(*) AS pct_missing FROM match_events
UNION ALL SELECT 'match_events' AS table_name, 'is_goal' AS column_name, 100.0 * count(*) FILTER (WHERE "is_goal" IS NULL) / count(*) AS pct_missing FROM match_events
UNION ALL SELECT 'match_events' AS table_name, 'qualifiers' AS column_name, 100.0 * count(*) FILTER (WHERE "qualifiers" IS NULL) / count(*) AS pct_missing FROM match_events
UNION ALL SELECT 'match_events' AS table_name, 'received_at' AS column_name, 100.0 * count(*) FILTER (WHERE "received_at" IS NULL) / count(*) AS pct_missing FROM match_events
UNION ALL SELECT 'players' AS table_name, 'id' AS column_name, 100.0 * count(*) FILTER (WHERE "id" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'first_name' AS column_name, 100.0 * count(*) FILTER (WHERE "first_name" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'second_name' AS column_name, 100.0 * count(*) FILTER (WHERE "second_name" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'web_name' AS column_name, 100.0 * count(*) FILTER (WHERE "web_name" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'team' AS column_name, 100.0 * count(*) FILTER (WHERE "team" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'team_short' AS column_name, 100.0 * count(*) FILTER (WHERE "team_short" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'position' AS column_name, 100.0 * count(*) FILTER (WHERE "position" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'status' AS column_name, 100.0 * count(*) FILTER (WHERE "status" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'news' AS column_name, 100.0 * count(*) FILTER (WHERE "news" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'price' AS column_name, 100.0 * count(*) FILTER (WHERE "price" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'total_points' AS column_name, 100.0 * count(*) FILTER (WHERE "total_points" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'minutes' AS column_name, 100.0 * count(*) FILTER (WHERE "minutes" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'starts' AS column_name, 100.0 * count(*) FILTER (WHERE "starts" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'goals_scored' AS column_name, 100.0 * count(*) FILTER (WHERE "goals_scored" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'assists' AS column_name, 100.0 * count(*) FILTER (WHERE "assists" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'clean_sheets' AS column_name, 100.0 * count(*) FILTER (WHERE "clean_sheets" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'goals_conceded' AS column_name, 100.0 * count(*) FILTER (WHERE "goals_conceded" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'yellow_cards' AS column_name, 100.0 * count(*) FILTER (WHERE "yellow_cards" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'red_cards' AS column_name, 100.0 * count(*) FILTER (WHERE "red_cards" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'saves' AS column_name, 100.0 * count(*) FILTER (WHERE "saves" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'bonus' AS column_name, 100.0 * count(*) FILTER (WHERE "bonus" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'bps' AS column_name, 100.0 * count(*) FILTER (WHERE "bps" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'xG' AS column_name, 100.0 * count(*) FILTER (WHERE "xG" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'xA' AS column_name, 100.0 * count(*) FILTER (WHERE "xA" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'xGI' AS column_name, 100.0 * count(*) FILTER (WHERE "xGI" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'xG_per90' AS column_name, 100.0 * count(*) FILTER (WHERE "xG_per90" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'xA_per90' AS column_name, 100.0 * count(*) FILTER (WHERE "xA_per90" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'influence' AS column_name, 100.0 * count(*) FILTER (WHERE "influence" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'creativity' AS column_name, 100.0 * count(*) FILTER (WHERE "creativity" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'threat' AS column_name, 100.0 * count(*) FILTER (WHERE "threat" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'ict_index' AS column_name, 100.0 * count(*) FILTER (WHERE "ict_index" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'form' AS column_name, 100.0 * count(*) FILTER (WHERE "form" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'points_per_game' AS column_name, 100.0 * count(*) FILTER (WHERE "points_per_game" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'selected_by_percent' AS column_name, 100.0 * count(*) FILTER (WHERE "selected_by_percent" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'transfers_in' AS column_name, 100.0 * count(*) FILTER (WHERE "transfers_in" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'transfers_out' AS column_name, 100.0 * count(*) FILTER (WHERE "transfers_out" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'players' AS table_name, 'chance_of_playing_next_round' AS column_name, 100.0 * count(*) FILTER (WHERE "chance_of_playing_next_round" IS NULL) / count(*) AS pct_missing FROM players
UNION ALL SELECT 'player_history' AS table_name, 'player_id' AS column_name, 100.0 * count(*) FILTER (WHERE "player_id" IS NULL) / count(*) AS pct_missing FROM player_history
UNION ALL SELECT 'player_history' AS table_name, 'season' AS column_name, 100.0 * count(*) FILTER (WHERE "season" IS NULL) / count(*) AS pct_missing FROM player_history
UNION ALL SELECT 'player_history' AS table_name, 'gameweek' AS column_name, 100.0 * count(*) FILTER (WHERE "gameweek" IS NULL) / count(*) AS pct_missing FROM player_history
UNION ALL SELECT 'player_history' AS table_name, 'web_name' AS column_name, 100.0 * count(*) FILTER (WHERE "web_name" IS NULL) / count(*) AS pct_missing FROM player_history
UNION ALL SELECT 'player_history' AS table_name, 'team' AS column_name, 100.0 * count(*) FILTER (WHERE "team" IS NULL) / count(*) AS pct_missing FROM player_history
UNION ALL SELECT 'player_history' AS table_name, 'opponent' AS column_name, 100.0 * count(*) FILTER (WHERE "opponent" IS NULL) / count(*) AS pct_missing FROM player_history
UNION ALL SELECT 'player_history' AS table_name, 'was_home' AS column_name, 100.0 * count(*) FILTER (WHERE "was_home" IS NULL) / count(*) AS pct_missing FROM player_history
UNION ALL SELECT 'player_history' AS table_name, 'minutes' AS column_name, 100.0 * count(*) FILTER (WHERE "minutes" IS NULL) / count(*) AS pct_missing FROM player_history
UNION ALL SELECT 'player_history' AS table_name, 'goals_scored' AS column_name, 100.0 * count(*) FILTER (WHERE "goals_scored" IS NULL) / count(*) AS pct_missing FROM player_history
UNION ALL SELECT 'player_history' AS table_name, 'assists' AS column_name, 100.0 * count(*) FILTER (WHERE "assists" IS NULL) / count(*) AS pct_missing FROM player_history
UNION ALL SELECT 'player_history' AS table_name, 'clean_sheets' AS column_name, 100.0 * count(*) FILTER (WHERE "clean_sheets" IS NULL) / count(*) AS pct_missing FROM player_history
UNION ALL SELECT 'player_history' AS table_name, 'total_points' AS column_name, 100.0 * count(*) FILTER (WHERE "total_points" IS NULL) / count(*) AS pct_missing FROM player_history
UNION ALL SELECT 'player_history' AS table_name, 'expected_goals' AS column_name, 100.0 * count(*) FILTER (WHERE "expected_goals" IS NULL) / count(*) AS pct_missing FROM player_history
UNION ALL SELECT 'player_history' AS table_name, 'expected_assists' AS column_name, 100.0 * count(*) FILTER (WHERE "expected_assists" IS NULL) / count(*) AS pct_missing FROM player_history
UNION ALL SELECT 'player_history' AS table_name, 'influence' AS column_name, 100.0 * count(*) FILTER (WHERE "influence" IS NULL) / count(*) AS pct_missing FROM player_history
UNION ALL SELECT 'player_history' AS table_name, 'creativity' AS column_name, 100.0 * count(*) FILTER (WHERE "creativity" IS NULL) / count(*) AS pct_missing FROM player_history
UNION ALL SELECT 'player_history' AS table_name, 'threat' AS column_name, 100.0 * count(*) FILTER (WHERE "threat" IS NULL) / count(*) AS pct_missing FROM player_history
UNION ALL SELECT 'player_history' AS table_name, 'value' AS column_name, 100.0 * count(*) FILTER (WHERE "value" IS NULL) / count(*) AS pct_missing FROM player_history
UNION ALL SELECT 'player_history' AS table_name, 'selected' AS column_name, 100.0 * count(*) FILTER (WHERE "selected" IS NULL) / count(*) AS pct_missing FROM player_history
UNION ALL SELECT 'player_history' AS table_name, 'transfers_in' AS column_name, 100.0 * count(*) FILTER (WHERE "transfers_in" IS NULL) / count(*) AS pct_missing FROM player_history
UNION ALL SELECT 'player_history' AS table_name, 'transfers_out' AS column_name, 100.0 * count(*) FILTER (WHERE "transfers_out" IS NULL) / count(*) AS pct_missing FROM player_history
) WHERE pct_missing > 0
