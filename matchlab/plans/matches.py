"""Jobs over the results-and-odds export: current matches, team-match views and pre-match features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.functions.market import (implied_probability_columns, market_entropy,
                                       market_favourite, sample_sd)
from matchlab.functions.market import ODDS_COLUMNS
from matchlab.functions.names import SOURCE_OF_TABLE, canonical_names
from matchlab.operators import events as ev
from matchlab.operators import matches as mo
from matchlab.operators import ratings
from matchlab.session import scratch_path
from matchlab.sources import landing
from matchlab.sources.tables import load_current_matches, load_events, read_table


def load_matches(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current matches table and return it as stored.

    It has one row per match id, with ``id`` renamed ``match_id`` and the date
    parsed. Matches whose date could not be parsed are also listed, with the
    reason, as JSON lines in ``<out_dir>-unparsed-dates``. ``out_dir`` defaults
    to a fresh folder under the session's checkpoint folder.
    """
    out_dir = out_dir or scratch_path(spark, "matches")
    matches = read_table(spark, base_dir, "matches")
    landing.write_current_matches(matches, out_dir)
    landing.unparsed_dates(matches).write.mode("errorifexists").json(f"{out_dir}-unparsed-dates")
    return spark.read.parquet(out_dir)


def match_derived_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per match: shots-on-target difference, total goals, goal difference, goals by half."""
    return mo.match_derived_columns(load_current_matches(spark, base_dir))


def team_match_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two rows per match, one from each side's view."""
    return mo.team_match_long(load_current_matches(spark, base_dir))


def _long_with_time(spark: SparkSession, base_dir: str, fields: tuple[str, ...] | None = None) -> DataFrame:
    return mo.team_match_long(load_current_matches(spark, base_dir), keep=("league", "match_date"),
                              fields=fields)


def rolling_form(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team-match: means over the previous five matches of the team."""
    return mo.rolling_form(_long_with_time(spark, base_dir, ("team", "goals_for", "goals_against",
                                                            "shots_for", "sot_for", "points")))


def momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team-match: prior-3 mean goals minus prior-10 mean goals."""
    return mo.momentum(_long_with_time(spark, base_dir, ("team", "goals_for")))


def clutch_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team-match: late over early goals in the previous five matches."""
    timing = ev.goal_timing(load_events(spark, base_dir, "match_id", "team_name", "minute", "is_goal"))
    return mo.clutch_ratio(_long_with_time(spark, base_dir, ("team",)), timing)


def team_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per match: each side's pre-match points and goal difference per game, and a rating."""
    return mo.team_strength(_long_with_time(spark, base_dir, ("team", "is_home", "goals_for",
                                                             "goals_against", "points")))


def rest_and_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per match: each side's rest days and the volatility of its goals over the previous five."""
    long = mo.team_match_long(load_current_matches(spark, base_dir), keep=("league", "match_date"),
                              fields=("team", "is_home", "goals_for"))
    return mo.rest_and_volatility(long)


def head_to_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per match: the record of earlier meetings with the same home and away club."""
    return mo.head_to_head(load_current_matches(spark, base_dir))


def match_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per match: home share of shots and corners, and card intensity."""
    return mo.match_ratios(load_current_matches(spark, base_dir))


def team_home_advantage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per club: mean goals scored and conceded at home and away, and its home advantage."""
    long = mo.team_match_long(load_current_matches(spark, base_dir),
                              fields=("team", "is_home", "goals_for", "goals_against"))
    return mo.team_home_advantage(long)


def referee_prematch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per match: the referee's record in earlier matches."""
    return mo.referee_prematch(load_current_matches(spark, base_dir))


def referee_bias(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-table home-win rate and card bias per referee."""
    return mo.referee_bias(load_current_matches(spark, base_dir))


def home_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean home goals per home team and the unweighted mean of those means."""
    return mo.home_scoring(load_current_matches(spark, base_dir))


def chronological_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global 0-based position of every current match in time order."""
    return mo.time_positions(load_current_matches(spark, base_dir))


def time_series_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five walk-forward folds over matches in time order."""
    return mo.walk_forward_folds(mo.time_positions(load_current_matches(spark, base_dir)))


def implied_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Margin-free home, draw and away probabilities from the main bookmaker's odds."""
    m = load_current_matches(spark, base_dir)
    return m.select("match_id", *implied_probability_columns(F.col("b365h"), F.col("b365d"), F.col("b365a")))


def market_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per match: spread of each outcome's odds across feeds, market entropy and favourite."""
    m = load_current_matches(spark, base_dir)
    probs = [F.col("implied_prob_h"), F.col("implied_prob_d"), F.col("implied_prob_a")]
    return m.select(
        "match_id",
        *[sample_sd(*[F.col(c) for c in ODDS_COLUMNS[o]]).alias(f"spread_{o}") for o in ("h", "d", "a")],
        market_entropy(*probs).alias("market_entropy"),
        market_favourite(*probs).alias("favourite"),
    )


def normalize_team_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every club spelling in matches, events and players with the club's canonical name."""
    aliases = read_table(spark, base_dir, "team_aliases")
    matches = read_table(spark, base_dir, "matches")
    sources = {
        "matches": matches.select(F.col("home_team").alias("raw_name")).union(
            matches.select(F.col("away_team").alias("raw_name"))),
        "match_events": read_table(spark, base_dir, "match_events").select(F.col("team_name").alias("raw_name")),
        "players": read_table(spark, base_dir, "players").select(F.col("team").alias("raw_name")),
    }
    parts = []
    for table, names in sources.items():
        distinct = names.where(F.col("raw_name").isNotNull()).distinct()
        resolved = canonical_names(distinct, "raw_name", aliases, SOURCE_OF_TABLE[table])
        parts.append(resolved.select(F.lit(table).alias("source_table"), "raw_name", "canonical"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def elo_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per match: both clubs' Elo ratings before it and the home side's win expectation."""
    return ratings.elo_ratings(load_current_matches(spark, base_dir))


def club_goal_strengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attack and defence factor of every club and the home advantage of its league."""
    return ratings.goal_strengths(load_current_matches(spark, base_dir))


def league_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standings of every league and season."""
    return ratings.league_table(load_current_matches(spark, base_dir))
