"""Expected goals of every shot from eight features, and what follows from them per team, minute and match.

The model learns from the earliest 80% of the located shots. Preprocessing and
model are one saved pipeline; every job scores with the pipeline as reloaded.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlab.functions.poisson import goal_probabilities, result_probabilities
from matchlab.ml import logistic as lg
from matchlab.ml.shots import TRAIN_FRACTION, xg_features
from matchlab.operators import shots as so
from matchlab.operators.matches import team_history_window, team_match_long
from matchlab.operators.ordering import exact_percentiles, time_split_flag
from matchlab.operators.reconciliation import team_sides
from matchlab.plans.models import FULL_SHOT_FEATURES
from matchlab.session import cut_lineage, scratch_path, sized_for_fitting
from matchlab.sources.tables import distinct_events, is_true, load_current_matches, read_table


def shot_model_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every shot with the eight features, its team and minute, and its part of the time split.

    ``split`` is null for shots without coordinates, which no model learns from.
    """
    events = read_table(spark, base_dir, "match_events")
    dates = load_current_matches(spark, base_dir).select("match_id", "match_date")
    shots = distinct_events(events.where(is_true("is_shot")), "match_id", "minute", "team_name", "is_goal", "x", "y", "qualifiers")
    rows = (xg_features(shots.join(dates, "match_id", "left"))
            .join(shots.select(F.col("id").alias("shot_id"), "team_name", "minute"), "shot_id")
            .join(so.defensive_pressure(events).withColumnRenamed("id", "shot_id"), "shot_id")
            .join(so.buildup_window(events).withColumnRenamed("id", "shot_id"), "shot_id"))
    rows = cut_lineage(rows)
    located = F.col("distance").isNotNull()
    early = time_split_flag(rows.where(located), TRAIN_FRACTION, id_col="shot_id")
    return sized_for_fitting(rows.withColumn("split", F.when(located, F.when(early, "train").otherwise("test"))))


def training_scalings(train: DataFrame) -> list[lg.Scaling]:
    """Fill and scaling of the eight features; the fill values of distance and angle are exact medians."""
    scalings = lg.training_scaling(train, FULL_SHOT_FEATURES, exact_median=False)
    medians = {c: exact_percentiles(train, c, [0.5]) for c in ("distance", "angle")}
    return [replace(s, median=medians[s.feature][0]) if medians.get(s.feature) else s for s in scalings]


def with_goal_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the model's goal probability as ``p``."""
    scored = model.transform(rows)
    return scored.select(*rows.columns, (F.col("p") if "p" in scored.columns else lg.positive_probability(scored)).alias("p"))


def scored_shots(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every shot with its expected goals ``xg``, from the saved and reloaded pipeline.

    The pipeline is saved to ``out_dir``, by default a fresh folder under the
    session's checkpoint folder. Shots without coordinates take the training medians.
    """
    shots = shot_model_table(spark, base_dir)
    train = shots.where("split = 'train'")
    out_dir = out_dir or scratch_path(spark, "expected-goals-model")
    lg.fit_logistic(train, FULL_SHOT_FEATURES, "is_goal", scalings=training_scalings(train)).write().save(out_dir)
    return with_goal_probability(PipelineModel.load(out_dir), shots).withColumnRenamed("p", "xg")


def summed_by_team(shots: DataFrame) -> DataFrame:
    """Shots, big chances, summed and mean expected goals per match and team."""
    return shots.where(F.col("team_name").isNotNull()).groupBy("match_id", "team_name").agg(
        F.count("*").alias("shots"), F.sum("big_chance").cast("long").alias("big_chances"), F.sum("xg").alias("xg_for"),
        F.avg("xg").alias("mean_xg_per_shot"))


def team_match_xg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per match and team: shots, big chances, expected goals and their mean per shot."""
    return summed_by_team(scored_shots(spark, base_dir))


def xg_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running expected goals of both sides of each match, one row a minute with a shot."""
    teams = scored_shots(spark, base_dir).groupBy("match_id", "team_name", "minute").agg(F.sum("xg").alias("xg"))
    matches, aliases = load_current_matches(spark, base_dir), read_table(spark, base_dir, "team_aliases")
    sides = team_sides(teams.select("match_id", "team_name").distinct(), matches, aliases)
    minutes = teams.join(sides, ["match_id", "team_name"]).groupBy("match_id", "minute").agg(
        *[F.sum(F.when(F.col("is_home") == flag, F.col("xg")).otherwise(0.0)).alias(side) for side, flag in (("home", 1), ("away", 0))])
    so_far = Window.partitionBy("match_id").orderBy("minute")
    return minutes.select("match_id", "minute", *[F.sum(side).over(so_far).alias(f"{side}_xg") for side in ("home", "away")])


def poisson_forecast(matches: DataFrame, side_xg: DataFrame, n: int = 5) -> DataFrame:
    """Result probabilities of every match from the mean expected goals of each side's ``n`` previous matches.

    ``side_xg`` has match_id, is_home and xg; a side without a row had none.
    ``edge_home`` is the home-win probability minus the bookmaker's, margin included.
    """
    long = team_match_long(matches, keep=("league", "match_date"), fields=("team", "is_home")).join(side_xg, ["match_id", "is_home"], "left")
    recent = F.avg(F.coalesce("xg", F.lit(0.0))).over(team_history_window(-n))
    sides = long.select("match_id", "is_home", recent.alias("mean"))
    per_match = sides.groupBy("match_id").agg(*[F.max(F.when(F.col("is_home") == flag, F.col("mean"))).alias(f"{side}_xg_avg{n}")
                                                for side, flag in (("home", 1), ("away", 0))])
    goals = per_match.select("*", *[F.array(*goal_probabilities(F.col(f"{side}_xg_avg{n}"))).alias(side) for side in ("home", "away")])
    chances = goals.select("match_id", f"home_xg_avg{n}", f"away_xg_avg{n}", *[p.alias(f"prob_{r}") for r, p in result_probabilities("home", "away").items()])
    return chances.join(matches.select("match_id", "implied_prob_h"), "match_id").withColumn(
        "edge_home", F.col("prob_h") - F.col("implied_prob_h")).drop("implied_prob_h")


def match_poisson_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per match: home, draw and away probabilities from recent expected goals, and the edge over the home price."""
    matches, aliases = load_current_matches(spark, base_dir), read_table(spark, base_dir, "team_aliases")
    teams = team_match_xg(spark, base_dir).select("match_id", "team_name", "xg_for")
    side_xg = teams.join(team_sides(teams, matches, aliases), ["match_id", "team_name"]).groupBy("match_id", "is_home").agg(F.sum("xg_for").alias("xg"))
    return poisson_forecast(matches, side_xg)
