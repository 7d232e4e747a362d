"""Jobs over the event feed: per-event flags and per-team-match aggregates.

Each job takes the session and the folder holding the stored tables and
returns a DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.operators import events as ev
from matchlab.sources.tables import load_current_matches, load_events, read_table


def event_action_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six 0/1 action flags per distinct event."""
    return ev.event_action_flags(read_table(spark, base_dir, "match_events"))


def team_event_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team-match sums of action flags, pass accuracy and high-press share."""
    return ev.team_event_aggregates(read_table(spark, base_dir, "match_events"))


def pass_decentralization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team-match, distinct players who completed a pass."""
    e = load_events(spark, base_dir, "match_id", "team_name", "event_type", "outcome", "player_id")
    return ev.pass_decentralization(e)


def altitude_of_play(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team-match, mean x of passes, recoveries, tackles and interceptions."""
    e = load_events(spark, base_dir, "match_id", "team_name", "event_type", "x")
    return ev.altitude_of_play(e)


def goal_timing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team-match, goals from minute 75 on and before it."""
    e = load_events(spark, base_dir, "match_id", "team_name", "minute", "is_goal")
    return ev.goal_timing(e)


def ppda(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team-match passes allowed per defensive action beyond x = 40."""
    e = load_events(spark, base_dir, "match_id", "team_name", "event_type", "outcome", "x")
    return ev.ppda(e)


def distinct_event_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-seen name and team, and event count, of every event-feed player id."""
    e = load_events(spark, base_dir, "match_id", "player_id", "player_name", "team_name")
    return ev.distinct_event_players(e)


def enrich_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct event with its match's home and away team, date and referee.

    ``team_is_home`` is 1 when the acting team's text equals the home team's
    exactly. Events of unknown matches keep null match columns. The match side
    is one row per match, so Spark broadcasts it when its measured size allows
    and otherwise sort-merges, with adaptive skew splitting for a match that
    carries a large share of the feed.
    """
    e = load_events(spark, base_dir, "match_id", "team_name")
    m = load_current_matches(spark, base_dir).select(
        "match_id", "home_team", "away_team", "match_date", "referee")
    joined = e.join(m, "match_id", "left")
    return joined.select(
        "id", "match_id", "team_name", "home_team", "away_team", "match_date", "referee",
        F.coalesce((F.col("team_name") == F.col("home_team")).cast("int"), F.lit(0)).alias("team_is_home"))
