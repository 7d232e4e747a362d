"""Jobs over shots: geometry, zones, neighbourhood features and shot reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.functions.geometry import goalmouth_zone as zone_of, shot_geometry_columns
from matchlab.operators import profile as po
from matchlab.operators import shots as so
from matchlab.sources.tables import load_current_matches, load_events, read_table, shots_only


def shot_geometry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shot: distance and angle to goal, their square and product, area and central flags."""
    shots = shots_only(load_events(spark, base_dir, "is_shot", "x", "y"))
    return shots.select("id", *shot_geometry_columns(F.col("x"), F.col("y")))


def goalmouth_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shot: the nine-cell goal-mouth zone it crossed the line in."""
    shots = shots_only(load_events(spark, base_dir, "is_shot", "goal_mouth_y", "goal_mouth_z"))
    return shots.select("id", zone_of(F.col("goal_mouth_y"), F.col("goal_mouth_z")).alias("porteria_zone"))


def shot_quality_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shot: the fixed-weight quality index."""
    shots = shots_only(load_events(spark, base_dir, "is_shot", "x", "y", "qualifiers"))
    return so.shot_quality_index(shots, so.largest_shot_distance(shots))


def away_shots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shots by each match's away team, marked goal or not."""
    shots = shots_only(load_events(spark, base_dir, "match_id", "team_name", "player_name", "x", "y",
                                   "is_shot", "is_goal"))
    return so.away_shots(shots, load_current_matches(spark, base_dir))


def defensive_pressure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shot: opposing events within 10 units on both axes in the same match minute."""
    e = read_table(spark, base_dir, "match_events")
    return so.defensive_pressure(e)


def buildup_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shot: completed passes and distinct players of its team in the 60 s before it."""
    e = read_table(spark, base_dir, "match_events")
    return so.buildup_window(e)


def conversion_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goal percentage of shots by distance band along the pitch."""
    return so.conversion_by_zone(shots_only(load_events(spark, base_dir, "is_shot", "is_goal", "x")))


def conversion_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goal percentage over pitch cells of the attacking half."""
    return so.conversion_grid(shots_only(load_events(spark, base_dir, "is_shot", "is_goal", "x", "y")))


def top_missers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten player-team pairs with the most shots that were not goals."""
    shots = shots_only(load_events(spark, base_dir, "is_shot", "is_goal", "player_name", "team_name"))
    return so.top_missers(shots)


def pitch_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event counts over a 50 x 50 grid spanning the data's own x and y range."""
    return po.pitch_heatmap(load_events(spark, base_dir, "x", "y"))


def sample_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded sample of at most 80,000 distinct events."""
    e = load_events(spark, base_dir, "match_id", "x", "y", "event_type")
    return po.sample_rows(e, "id", n=80000, seed=42)
