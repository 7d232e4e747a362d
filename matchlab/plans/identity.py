"""Jobs linking event-feed players to fantasy players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.functions.names import canonical_names
from matchlab.operators import events as ev
from matchlab.operators import identity as idm
from matchlab.operators.players import linked_profiles
from matchlab.session import scratch_path
from matchlab.sources.tables import distinct_rows, load_events, read_table


def _event_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event-feed player id with its first-seen name and team, and the team's canonical club."""
    seen = ev.distinct_event_players(load_events(spark, base_dir, "match_id", "player_id", "player_name",
                                                 "team_name"))
    aliases = read_table(spark, base_dir, "team_aliases")
    return canonical_names(seen, "team_name", aliases, "events", out_col="club").select(
        "player_id", F.col("player_name").alias("name"), "team_name", "club")


def _fantasy_players(spark: SparkSession, base_dir: str) -> DataFrame:
    players = distinct_rows(read_table(spark, base_dir, "players"))
    aliases = read_table(spark, base_dir, "team_aliases")
    return canonical_names(players, "team", aliases, "fantasy", out_col="club").select(
        F.col("id").alias("fpl_id"), "first_name", "second_name", "web_name", "club")


def player_identity_map(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Event-feed player id to fantasy id by tiered name matching within the club.

    The map is written as JSON lines, one object per event-feed player, and
    returned as stored. ``out_dir`` defaults to a fresh folder under the
    session's checkpoint folder.
    """
    out_dir = out_dir or scratch_path(spark, "player_identity_map")
    identity = idm.identity_map(_event_players(spark, base_dir), _fantasy_players(spark, base_dir))
    identity.write.mode("errorifexists").json(out_dir)
    return spark.read.schema(identity.schema).json(out_dir)


def unmatched_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-feed players the identity map leaves unmatched, with first-seen name and team."""
    players = _event_players(spark, base_dir)
    mapped = idm.identity_map(players, _fantasy_players(spark, base_dir)).select("player_id")
    return players.join(mapped, "player_id", "left_anti").select(
        "player_id", F.col("name").alias("player_name"), "team_name")


def linked_player_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fantasy player found on the pitch: its actions there beside its gameweek record."""
    events = load_events(spark, base_dir, "match_id", "player_id", "event_type", "outcome", "is_shot", "is_goal")
    history = distinct_rows(read_table(spark, base_dir, "player_history"))
    return linked_profiles(player_identity_map(spark, base_dir), events, history)
