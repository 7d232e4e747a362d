"""Jobs over the course of play: score at each shot, passing networks, possessions and expected threat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlab.operators import sequences, threat
from matchlab.session import cut_lineage, scratch_path
from matchlab.sources.tables import load_events


def shot_game_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shot: the score just before it and whether its team was winning, drawing or losing."""
    return sequences.shot_game_state(load_events(spark, base_dir, "match_id", "minute", "second", "team_name", "is_shot", "is_goal"))


def pass_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per match and team: how many passes each player received from each other one."""
    return sequences.pass_network(load_events(spark, base_dir, "match_id", "minute", "second", "team_name", "player_id", "event_type", "outcome"))


def possession_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every possession of every match, with its length, completed passes, players, shots and goals."""
    return sequences.possessions(load_events(spark, base_dir, "match_id", "period", "minute", "second", "team_name", "player_id", "event_type", "outcome",
                                             "is_touch", "is_shot", "is_goal"))


def player_expected_threat(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per player: how much completed passes raised the chance of a goal within five actions.

    The value of every pitch cell is written as Parquet to ``out_dir``, by default
    a fresh folder under the session's checkpoint folder.
    """
    events = load_events(spark, base_dir, "player_id", "event_type", "outcome", "x", "y", "end_x", "end_y", "is_shot", "is_goal")
    moves = cut_lineage(threat.player_moves(events))
    values = threat.cell_values(moves)
    threat.cell_value_table(moves, values).coalesce(1).write.mode("errorifexists").parquet(out_dir or scratch_path(spark, "pitch_cell_values"))
    return threat.player_threat(moves, values)
