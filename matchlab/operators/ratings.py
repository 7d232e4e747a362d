"""Club strength from match results: running Elo ratings, Poisson attack and defence factors, and standings."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlab.operators.matches import team_match_long, time_order

START_ELO = 1500.0
ELO_STEP = 32.0
HOME_SCORE = {"H": 1.0, "D": 0.5, "A": 0.0}


def elo_ratings(matches: DataFrame) -> DataFrame:
    """Per match: both clubs' Elo before it, their difference and the home side's win expectation.

    Every rating depends on all earlier results of the league, so a league is
    worked through in time order by one task. It streams the league's matches and
    holds only the clubs' current ratings; leagues run side by side.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        league, ratings = None, defaultdict(lambda: START_ELO)
        for batch in batches:
            rows = []
            for row_league, match_id, home, away, result in zip(*(c.to_pylist() for c in batch.columns)):
                if row_league != league:
                    league, ratings = row_league, defaultdict(lambda: START_ELO)
                before = ratings[home], ratings[away]
                expected = 1 / (1 + 10 ** ((before[1] - before[0]) / 400))
                gain = ELO_STEP * (HOME_SCORE[result] - expected)
                ratings[home] += gain
                ratings[away] -= gain
                rows.append((match_id, *before, before[0] - before[1], expected))
            kinds = [pa.int64(), *[pa.float64()] * 4]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)],
                                  ["match_id", "home_elo", "away_elo", "elo_diff", "elo_win_prob"])

    ordered = matches.repartition("league").sortWithinPartitions("league", *time_order())
    return ordered.select("league", "match_id", "home_team", "away_team", "ftr").mapInArrow(
        rate, "match_id long, home_elo double, away_elo double, elo_diff double, elo_win_prob double")


def fit_goal_factors(home: np.ndarray, away: np.ndarray, matches: np.ndarray, home_goals: np.ndarray, away_goals: np.ndarray,
                     clubs: int) -> np.ndarray:
    """Logarithms of the attack factors, the defence factors and the home advantage, in this order.

    They maximise the Poisson log-likelihood of the summed scores minus half
    their sum of squares. The objective is strictly concave; Newton steps are
    halved until they gain. Position i of the first five arrays describes all
    matches of one home and away club.
    """
    size = 2 * clubs + 1
    design = np.zeros((2 * len(home), size))
    row = np.arange(len(home))
    design[row, home] = design[row, clubs + away] = design[row, -1] = 1
    design[len(home) + row, away] = design[len(home) + row, clubs + home] = 1
    played, goals = np.tile(matches, 2), np.concatenate([home_goals, away_goals])

    def value(factors: np.ndarray) -> float:
        return float(goals @ (design @ factors) - played @ np.exp(design @ factors) - factors @ factors / 2)

    factors = np.zeros(size)
    for _ in range(100):
        expected = played * np.exp(design @ factors)
        slope = design.T @ (goals - expected) - factors
        step = np.linalg.solve(design.T @ (design * expected[:, None]) + np.eye(size), slope)
        if np.abs(step).max() < 1e-12:
            break
        now, share = value(factors), 1.0
        while value(factors + share * step) < now and share > 1e-6:
            share /= 2
        factors = factors + share * step
    return factors


def goal_strengths(matches: DataFrame) -> DataFrame:
    """Per league and club: matches played, attack, defence and the league's home advantage.

    A match's goals are Poisson counts with mean attack x defence (x home
    advantage). Matches are summed by pair of clubs before a league's factors are
    solved, so a task holds at most the square of the league's clubs, however many
    seasons there are.
    """
    pairs = matches.groupBy("league", "home_team", "away_team").agg(
        F.count("*").alias("n"), F.sum("fthg").alias("home_goals"), F.sum("ftag").alias("away_goals"))

    def solve(league: pd.DataFrame) -> pd.DataFrame:
        clubs = np.unique(np.concatenate([league.home_team, league.away_team]).astype(object))
        home, away = np.searchsorted(clubs, league.home_team), np.searchsorted(clubs, league.away_team)
        n = league.n.to_numpy()
        factors = np.exp(fit_goal_factors(home, away, n, league.home_goals.to_numpy(), league.away_goals.to_numpy(), len(clubs)))
        played = np.bincount(home, n, len(clubs)) + np.bincount(away, n * (home != away), len(clubs))
        return pd.DataFrame({"league": league.league.iloc[0], "team": clubs, "matches": played.astype("int64"),
                             "attack": factors[:len(clubs)], "defence": factors[len(clubs):-1], "home_advantage": factors[-1]})

    return pairs.groupBy("league").applyInPandas(
        solve, "league string, team string, matches long, attack double, defence double, home_advantage double")


def league_table(matches: DataFrame) -> DataFrame:
    """Standings per league and season: record, goals, points and rank.

    Rank goes by points, goal difference and goals scored, then by name.
    """
    rows = team_match_long(matches, keep=("league", "season"), fields=("team", "goals_for", "goals_against", "points"))
    table = rows.groupBy("league", "season", "team").agg(
        F.count("*").alias("played"), F.count_if(F.col("points") == 3).alias("won"), F.count_if(F.col("points") == 1).alias("drawn"),
        F.count_if(F.col("points") == 0).alias("lost"), F.sum("goals_for").alias("goals_for"), F.sum("goals_against").alias("goals_against"),
        F.sum("points").cast("long").alias("points")).withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
    place = Window.partitionBy("league", "season").orderBy(F.desc("points"), F.desc("goal_difference"), F.desc("goals_for"), "team")
    return table.select("league", "season", F.row_number().over(place).alias("rank"), "team", "played", "won", "drawn", "lost",
                        "goals_for", "goals_against", "goal_difference", "points")
