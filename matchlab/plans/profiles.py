"""Data-profile jobs: missing values, value shares, summaries, bands, boxes, outliers, correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlab.operators import profile as pr
from matchlab.plans.players import distinct_history, distinct_players
from matchlab.sources.tables import load_current_matches, load_events, table_path

PROFILED_TABLES = ["matches", "match_events", "players", "player_history"]
SUMMARY_COLUMNS = ["total_points", "minutes", "goals_scored", "assists", "price", "xG", "xA"]
OUTLIER_COLUMNS = ["total_points", "minutes", "goals_scored", "assists", "bps", "price", "xG"]
CORRELATED_COLUMNS = ["fthg", "ftag", "hs", "as_", "hst", "ast", "hc", "ac", "hy", "ay", "b365h", "b365a"]


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent missing per column of each football table as stored, columns with any missing."""
    out = None
    for name in PROFILED_TABLES:
        p = pr.null_profile(spark.read.parquet(table_path(base_dir, name)), name)
        out = p if out is None else out.unionByName(p)
    return out


def value_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of each value of result, event outcome and type, position and status."""
    matches = load_current_matches(spark, base_dir)
    events = load_events(spark, base_dir, "outcome", "event_type")
    players = distinct_players(spark, base_dir)
    parts = [pr.value_distribution(matches, "ftr"), pr.value_distribution(events, "outcome"),
             pr.value_distribution(events, "event_type"), pr.value_distribution(players, "position"),
             pr.value_distribution(players, "status")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, median and maximum of fantasy player statistics."""
    return pr.numeric_summary(distinct_players(spark, base_dir), SUMMARY_COLUMNS)


def group_mean_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sample sd of gameweek points per (season, gameweek), with the one-sd band."""
    return pr.group_mean_band(distinct_history(spark, base_dir), ["season", "gameweek"], "total_points")


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of gameweek points per gameweek."""
    return pr.box_stats(distinct_history(spark, base_dir), "gameweek", "total_points")


def zscore_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players more than three population sds from the mean, per statistic."""
    return pr.zscore_outliers(distinct_players(spark, base_dir), OUTLIER_COLUMNS)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation between match statistics on pairwise-complete rows."""
    return pr.correlation_matrix(load_current_matches(spark, base_dir), CORRELATED_COLUMNS)
