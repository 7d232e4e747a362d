"""Expected threat: what a pass adds to the chance of a goal within the next actions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlab.operators.events import is_completed_pass
from matchlab.sources.tables import is_true

COLUMNS, ROWS = 16, 8
ACTIONS_AHEAD = 5


def on_pitch(x: str, y: str) -> Column:
    """Whether both coordinates are known and between 0 and 100."""
    return F.coalesce(F.col(x).between(0, 100) & F.col(y).between(0, 100), F.lit(False))


def pitch_cell(x: str, y: str) -> Column:
    """Number of the equal pitch cell, left-closed; 100 lies in the last one."""
    def part(c: str, parts: int) -> Column:
        return F.least(F.floor(F.col(c) * parts / 100), F.lit(parts - 1))

    return (part(x, COLUMNS) * ROWS + part(y, ROWS)).cast("int")


def player_moves(events: DataFrame) -> DataFrame:
    """Shots and passes counted by player, start cell and, for completed passes, end cell.

    ``goals`` counts the shots that scored. This one table serves both the value
    of the cells and the players' totals.
    """
    shot = is_true("is_shot")
    moved = ~shot & F.coalesce(is_completed_pass(), F.lit(False)) & on_pitch("end_x", "end_y")
    actions = events.where(on_pitch("x", "y") & (shot | (F.col("event_type") == "Pass")))
    return (actions.select("player_id", pitch_cell("x", "y").alias("start"), F.when(moved, pitch_cell("end_x", "end_y")).alias("end"),
                           (shot & is_true("is_goal")).alias("goal"))
            .groupBy("player_id", "start", "end").agg(F.count("*").alias("actions"), F.count_if("goal").alias("goals")))


def cell_values(moves: DataFrame, steps: int = ACTIONS_AHEAD) -> np.ndarray:
    """The chance of a goal within ``steps`` actions from each cell, 0 for cells without actions.

    Every step replaces all values at once by the share of actions that score
    plus the old values where completed passes end. Only counts by start and end
    cell reach the driver, at most one for each pair of cells.
    """
    size = COLUMNS * ROWS
    moved, goals, actions = np.zeros((size, size)), np.zeros(size), np.zeros(size)
    for row in moves.groupBy("start", "end").agg(F.sum("actions").alias("n"), F.sum("goals").alias("goals")).collect():
        actions[row.start] += row.n
        goals[row.start] += row.goals
        if row.end is not None:
            moved[row.start, row.end] += row.n
    values = np.zeros(size)
    for _ in range(steps):
        values = np.divide(goals + moved @ values, actions, out=np.zeros(size), where=actions > 0)
    return values


def cell_value_table(moves: DataFrame, values: np.ndarray) -> DataFrame:
    """One row per cell: its column and row on the pitch and its value."""
    rows = [(i // ROWS, i % ROWS, float(v)) for i, v in enumerate(values)]
    return moves.sparkSession.createDataFrame(rows, "x_cell int, y_cell int, value double")


def player_threat(moves: DataFrame, values: np.ndarray) -> DataFrame:
    """Per player: completed passes and the change of value over them, in total and per pass."""
    value = F.array(*map(F.lit, values.tolist()))
    gain = (F.get(value, F.col("end")) - F.get(value, F.col("start"))) * F.col("actions")
    return (moves.where(F.col("player_id").isNotNull() & F.col("end").isNotNull()).groupBy("player_id")
            .agg(F.sum("actions").alias("passes"), F.sum(gain).alias("threat_added"))
            .withColumn("threat_per_pass", F.col("threat_added") / F.col("passes")))
