"""The shot table the expected-goals models train on, and its time-ordered split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlab.functions.geometry import angle_to_goal, distance_to_goal
from matchlab.functions.qualifiers import exact_flag, qualifier_list
from matchlab.operators.ordering import time_split_flag
from matchlab.sources.tables import is_true

XG_FEATURES = ["distance", "angle", "big_chance", "first_touch"]
TRAIN_FRACTION = 0.8


def located_shots(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Distinct shots with both coordinates, with their match's date (null for unknown matches).

    ``events`` are distinct events with id, match_id, is_shot, is_goal, x, y
    and qualifiers; ``matches`` the current matches with match_id and
    match_date (one row per match, so the join never multiplies shots).
    """
    shots = events.where(is_true("is_shot") & F.col("x").isNotNull() & F.col("y").isNotNull())
    dates = matches.select("match_id", "match_date")
    return shots.join(dates, "match_id", "left")


def xg_features(shots: DataFrame) -> DataFrame:
    """shot_id, match_id, match_date, is_goal (0/1) and the four model features."""
    names = qualifier_list(F.col("qualifiers"))
    return shots.select(
        F.col("id").alias("shot_id"), "match_id", "match_date",
        is_true("is_goal").cast("int").alias("is_goal"),
        distance_to_goal(F.col("x"), F.col("y")).alias("distance"),
        angle_to_goal(F.col("x"), F.col("y")).alias("angle"),
        exact_flag(names, "BigChance").alias("big_chance"),
        exact_flag(names, "FirstTouch").alias("first_touch"),
    )


def with_time_split(rows: DataFrame, id_col: str, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``split``: 'train' for the first floor(fraction n) rows by (match_date, match_id, id)."""
    train = time_split_flag(rows, fraction, id_col=id_col)
    return rows.withColumn("split", F.when(train, F.lit("train")).otherwise(F.lit("test")))
