"""Declared schemas of the provider tables.

Tables are read with these schemas, matched by column name, so a reordered or
widened export still lands the same columns with the same types.
"""

from pyspark.sql import types as T

_S, _I, _L, _D, _B, _TS = (T.StringType(), T.IntegerType(), T.LongType(),
                           T.DoubleType(), T.BooleanType(), T.TimestampType())


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Results-and-odds export, one row per match version.
MATCHES = _struct(
    [("id", _L), ("league", _S), ("season", _S), ("date", _S), ("time", _S),
     ("home_team", _S), ("away_team", _S), ("referee", _S)]
    + [(c, _I) for c in ("fthg", "ftag")] + [("ftr", _S)]
    + [(c, _I) for c in ("hthg", "htag")] + [("htr", _S)]
    + [(c, _I) for c in ("total_goals", "goal_diff", "hs", "as_", "hst", "ast", "hf", "af",
                         "hc", "ac", "hy", "ay", "hr", "ar")]
    + [(c, _D) for c in ("b365h", "b365d", "b365a", "bwh", "bwd", "bwa", "maxh", "maxd",
                         "maxa", "avgh", "avgd", "avga", "implied_prob_h", "implied_prob_d",
                         "implied_prob_a")]
    + [("updated_at", _TS)]
)

# On-pitch event feed, one row per action delivery.
MATCH_EVENTS = _struct(
    [("id", _L), ("match_id", _L), ("minute", _I), ("second", _I), ("period", _S),
     ("event_type", _S), ("outcome", _S), ("team_name", _S), ("player_name", _S),
     ("player_id", _L), ("x", _D), ("y", _D), ("end_x", _D), ("end_y", _D),
     ("goal_mouth_y", _D), ("goal_mouth_z", _D), ("is_touch", _B), ("is_shot", _B),
     ("is_goal", _B), ("qualifiers", _S), ("received_at", _TS)]
)

# Fantasy-game player rows.
PLAYERS = _struct(
    [("id", _L), ("first_name", _S), ("second_name", _S), ("web_name", _S), ("team", _S),
     ("team_short", _S), ("position", _S), ("status", _S), ("news", _S), ("price", _D)]
    + [(c, _I) for c in ("total_points", "minutes", "starts", "goals_scored", "assists",
                         "clean_sheets", "goals_conceded", "yellow_cards", "red_cards", "saves",
                         "bonus", "bps")]
    + [(c, _D) for c in ("xG", "xA", "xGI", "xG_per90", "xA_per90")]
    + [(c, _S) for c in ("influence", "creativity", "threat", "ict_index", "form",
                         "points_per_game", "selected_by_percent")]
    + [(c, _I) for c in ("transfers_in", "transfers_out", "chance_of_playing_next_round")]
)

# Fantasy-game gameweek history.
PLAYER_HISTORY = _struct(
    [("player_id", _L), ("season", _S), ("gameweek", _I), ("web_name", _S), ("team", _S),
     ("opponent", _S)]
    + [(c, _I) for c in ("was_home", "minutes", "goals_scored", "assists", "clean_sheets",
                         "total_points")]
    + [(c, _D) for c in ("expected_goals", "expected_assists", "influence", "creativity",
                         "threat")]
    + [("value", _I), ("selected", _L), ("transfers_in", _I), ("transfers_out", _I)]
)

# Club spellings per source.
TEAM_ALIASES = _struct([("alias", _S), ("canonical", _S), ("source", _S)])

# Raw API responses.
API_PAYLOADS = _struct(
    [("payload_id", _L), ("endpoint", _S), ("kind", _S), ("match_id", _L),
     ("fetched_at", _TS), ("http_status", _I), ("body", _S)]
)

TABLES = {
    "matches": MATCHES,
    "match_events": MATCH_EVENTS,
    "players": PLAYERS,
    "player_history": PLAYER_HISTORY,
    "team_aliases": TEAM_ALIASES,
    "api_payloads": API_PAYLOADS,
}

# Column spellings some exports use for the same field.
COLUMN_ALIASES = {
    "matches": {"as": "as_"},
    "players": {"expected_goals": "xG", "expected_assists": "xA"},
}
