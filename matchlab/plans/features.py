"""Composed feature tables: one row per shot and one row per match, written for the models.

Clubs are matched across providers by canonical name: event-feed team text
and results-export team text are each resolved through ``team_aliases`` with
their own source before any event aggregate meets a team-match row, so a club
spelled differently by the two feeds still gets its event statistics.

Some features knowingly look at the match itself or the whole table, as the
original analysis did, and are named for it: the provisional xG is fitted and
scored in-sample and uses where the shot crossed the goal line; the
per-team-match PPDA, decentralisation and altitude describe the same match;
the referee home-win rate and card bias are whole-table. The match table's
pre-match features (market, referee record, strength, form) use earlier
matches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.functions.geometry import GOALMOUTH_ZONES, goalmouth_zone, shot_geometry_columns
from matchlab.functions.market import ODDS_COLUMNS, market_entropy, sample_sd
from matchlab.functions.names import alias_resolution
from matchlab.functions.qualifiers import EXACT_FLAGS, exact_flag_columns, qualifier_names
from matchlab.ml import logistic as lg
from matchlab.operators import events as ev
from matchlab.operators import matches as mo
from matchlab.operators import shots as so
from matchlab.plans.expected_goals import scored_shots, summed_by_team
from matchlab.session import cut_lineage, scratch_path, sized_for_fitting
from matchlab.sources.tables import distinct_events, is_true, load_current_matches, read_table

GEOMETRY = ["distance_to_goal", "angle_to_goal", "dist_squared", "dist_angle", "is_in_area", "is_central"]
FLAGS = [name for name, _ in EXACT_FLAGS]
PRESSURE_BUILDUP = ["defensive_pressure", "buildup_passes", "buildup_unique_players", "buildup_decentralized"]
PROVISIONAL_FEATURES = GEOMETRY + FLAGS + PRESSURE_BUILDUP
ZONE_DUMMIES = [f"porteria_zone_{z}" for z in GOALMOUTH_ZONES]
SHOT_COLUMNS = ("match_id", "minute", "second", "team_name", "player_id", "player_name", "x", "y",
                "goal_mouth_y", "goal_mouth_z", "is_goal", "qualifiers")
CONTEXT_COLUMNS = ("match_id", "minute", "team_name", "player_id", "event_type", "outcome", "x", "is_goal")
ROLLED = ["goals_for", "goals_against", "shots_for", "shots_against", "sot_for", "sot_against",
          "corners_for", "cards_for", "points", "xg_for", "pass_accuracy", "progressive_passes",
          "big_chances", "high_press_pct", "crosses"]
SIDE_ROLLED = ["goals_for", "goals_against", "sot_for", "pass_accuracy", "progressive_passes",
               "big_chances", "high_press_pct", "crosses", "xg_for"]
DIFFS = [("goals_for_avg5", "goals_form_diff"), ("goals_against_avg5", "goals_conceded_diff"),
         ("sot_for_avg5", "sot_form_diff"), ("xg_for_avg5", "xg_form_diff"),
         ("pass_accuracy_avg5", "pass_accuracy_diff"), ("progressive_passes_avg5", "progressive_passes_diff"),
         ("big_chances_avg5", "big_chances_diff"), ("high_press_pct_avg5", "high_press_pct_diff"),
         ("crosses_avg5", "crosses_diff"), ("points_avg5", "points_form_diff")]
MARKET_FEATURES = ["implied_prob_h", "implied_prob_d", "implied_prob_a", "bookmaker_spread_home",
                   "bookmaker_spread_draw", "bookmaker_spread_away", "market_entropy"]
REFEREE_FEATURES = ["ref_home_win_rate_pre", "ref_avg_total_goals_pre", "ref_card_bias_pre"]
STRENGTH_FEATURES = ["home_strength_rating", "away_strength_rating", "strength_rating_diff",
                     "home_points_per_game_pre", "away_points_per_game_pre",
                     "home_goal_diff_per_game_pre", "away_goal_diff_per_game_pre"]
FORM_FEATURES = [f"{side}_{c}_avg5" for c in ("goals_for", "goals_against", "sot_for") for side in ("home", "away")]
EVENT_FORM_FEATURES = [f"{side}_{c}_avg5" for c in ("pass_accuracy", "progressive_passes", "big_chances",
                                                    "high_press_pct", "crosses", "xg_for")
                       for side in ("home", "away")]
DIFF_FEATURES = [d for _, d in DIFFS]
MATCH_FEATURES = (MARKET_FEATURES + REFEREE_FEATURES + STRENGTH_FEATURES + FORM_FEATURES
                  + EVENT_FORM_FEATURES + DIFF_FEATURES)


def canonical_team(df: DataFrame, col: str, aliases: DataFrame, source: str) -> DataFrame:
    """Replace ``col`` by its canonical club name (unknown spellings stay as they are)."""
    resolved = alias_resolution(aliases, source).withColumnRenamed("alias", "_alias")
    joined = df.join(resolved, df[col] == resolved["_alias"], "left")
    return joined.withColumn(col, F.coalesce(F.col("resolved"), F.col(col))).drop("_alias", "resolved")


def canonical_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event deliveries, repeats included, with ``team_name`` resolved to the canonical club."""
    aliases = read_table(spark, base_dir, "team_aliases")
    return canonical_team(read_table(spark, base_dir, "match_events"), "team_name", aliases, "events")


def canonical_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current matches with home and away team resolved to the canonical club."""
    aliases = read_table(spark, base_dir, "team_aliases")
    m = load_current_matches(spark, base_dir)
    return canonical_team(canonical_team(m, "home_team", aliases, "results"), "away_team", aliases, "results")


def shot_base(events: DataFrame) -> DataFrame:
    """Per shot: geometry, exact qualifier flags, pressure, build-up, goal-mouth zone and its dummies.

    ``events`` may hold repeated deliveries.
    """
    shots = distinct_events(events.where(is_true("is_shot")), *SHOT_COLUMNS)
    zone = goalmouth_zone(F.col("goal_mouth_y"), F.col("goal_mouth_z"))
    base = shots.select(
        "id", "match_id", "team_name", "player_id", "player_name", "minute", "second", "x", "y",
        is_true("is_goal").cast("int").alias("is_goal"),
        *shot_geometry_columns(F.col("x"), F.col("y")),
        *exact_flag_columns(qualifier_names(F.col("qualifiers"))),
        zone.alias("porteria_zone"))
    base = base.select("*", *[(F.col("porteria_zone") == z).cast("int").alias(f"porteria_zone_{z}")
                              for z in GOALMOUTH_ZONES])
    pressure = so.defensive_pressure(events)
    buildup = so.buildup_window(events)
    return base.join(pressure, "id", "left").join(buildup, "id", "left")


def provisional_xg(shots: DataFrame) -> DataFrame:
    """In-sample class-balanced logistic on the twenty shot features and zone dummies.

    Each class is weighted n / (2 n_class), so goals and misses carry equal
    total weight; the fit and the scores use the same shots.
    """
    counts = {r["is_goal"]: r["count"] for r in shots.groupBy("is_goal").count().collect()}
    n = sum(counts.values())
    if len(counts) < 2:
        return shots.withColumn("xg_provisional", F.lit(float(counts.get(1, 0)) / max(n, 1)))
    weight = F.when(F.col("is_goal") == 1, F.lit(n / (2.0 * counts[1]))).otherwise(F.lit(n / (2.0 * counts[0])))
    weighted = shots.withColumn("_w", weight)
    model = lg.fit_logistic(weighted, PROVISIONAL_FEATURES, "is_goal", weight="_w", unscaled=ZONE_DUMMIES,
                            exact_median=False)
    scored = model.transform(weighted)
    return scored.select(*shots.columns, lg.positive_probability(scored).alias("xg_provisional"))


def scored_shot_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shot base with the quality index and provisional xG, materialised once."""
    events = canonical_events(spark, base_dir)
    base = cut_lineage(shot_base(events))
    d = max(1.0, so.largest_shot_distance(base.where(F.col("x").isNotNull())) or 0.0)
    w = so.QUALITY_WEIGHTS
    quality = (w["big_chance"] * F.col("is_big_chance") + w["in_area"] * F.col("is_in_area")
               + w["counter"] * F.col("is_counter") + w["central"] * F.col("is_central")
               + w["distance"] * (F.lit(1.0) - F.col("distance_to_goal") / F.lit(d)))
    return cut_lineage(provisional_xg(sized_for_fitting(base.withColumn("shot_quality_index", quality))))


def team_context(spark: SparkSession, base_dir: str, shots: DataFrame) -> DataFrame:
    """Per (match_id, canonical team): xG debt, PPDA, passers, momentum, referee rates, altitude, clutch."""
    events = distinct_events(canonical_events(spark, base_dir), *CONTEXT_COLUMNS)
    matches = canonical_matches(spark, base_dir)
    keys = ["match_id", "team_name"]
    per_team = (events.groupBy(*keys).agg(F.lit(0).alias("_k")).drop("_k")
                .join(shots.groupBy(*keys).agg(F.sum("xg_provisional").alias("provisional_xg")), keys, "left")
                .join(ev.pass_decentralization(events).withColumnRenamed("passers", "pass_decentralization"),
                      keys, "left")
                .join(ev.altitude_of_play(events).withColumnRenamed("altitude", "altitude_of_play"), keys, "left")
                .join(ev.goal_timing(events), keys, "left")
                .join(ev.ppda(events).select(*keys, "ppda"), keys, "left"))
    long = mo.team_match_long(matches, keep=("league", "match_date", "referee")).select(
        "match_id", "league", "match_date", "referee", "team", "goals_for")
    ctx = long.join(per_team.withColumnRenamed("team_name", "team"), ["match_id", "team"], "left")
    ctx = ctx.fillna(0, subset=["provisional_xg", "pass_decentralization", "altitude_of_play", "late_goals",
                                "early_goals", "ppda"])
    ctx = ctx.join(mo.referee_bias(matches).drop("matches"), "referee", "left")
    w5, w3, w10 = mo.team_history_window(-5), mo.team_history_window(-3), mo.team_history_window(-10)

    def mean_min(col, w, k):
        return F.when(F.count(col).over(w) >= k, F.avg(col).over(w))

    early = F.when(F.count("early_goals").over(w5) >= 2, F.sum("early_goals").over(w5))
    late = F.when(F.count("late_goals").over(w5) >= 2, F.sum("late_goals").over(w5))
    return ctx.select(
        "match_id", F.col("team").alias("team_name"),
        (mean_min("provisional_xg", w5, 2) - mean_min("goals_for", w5, 2)).alias("home_xg_debt_5"),
        "ppda", "pass_decentralization",
        (mean_min("goals_for", w3, 1) - mean_min("goals_for", w10, 3)).alias("momentum"),
        "home_win_rate", "home_bias", "altitude_of_play",
        F.when(early > 0, late / early).cast("double").alias("clutch_ratio"))


def shot_feature_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per shot: geometry, flags, pressure, build-up, zone, quality, provisional xG, team context.

    The table is written as Parquet to ``out_dir``, by default a fresh folder under
    the session's checkpoint folder, and returned as stored.
    """
    shots = scored_shot_table(spark, base_dir)
    return stored_table(shots.join(team_context(spark, base_dir, shots), ["match_id", "team_name"], "left"),
                        out_dir or scratch_path(spark, "shot_features"))


def xg_provisional(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shot: the in-sample class-balanced provisional xG, with its match and canonical team."""
    return scored_shot_table(spark, base_dir).select(
        F.col("id").alias("shot_id"), "match_id", "team_name", "is_goal", "xg_provisional")


def canonical_team_xg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (match_id, canonical team): shots, big chances, summed and mean expected goals.

    Every shot is scored by the eight-feature model, located or not.
    """
    aliases = read_table(spark, base_dir, "team_aliases")
    return summed_by_team(canonical_team(scored_shots(spark, base_dir), "team_name", aliases, "events"))


def match_feature_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per match: identifiers, labels and 45 pre-match features.

    The table is written as Parquet to ``out_dir``, by default a fresh folder under
    the session's checkpoint folder, and returned as stored.
    """
    matches = canonical_matches(spark, base_dir)
    events = canonical_events(spark, base_dir)
    keys = ["match_id", "team_name"]
    team_events = (ev.team_event_aggregates(events)
                   .join(canonical_team_xg(spark, base_dir), keys, "left"))
    long = mo.team_match_long(matches, keep=("league", "match_date"))
    long = long.join(team_events.withColumnRenamed("team_name", "team"), ["match_id", "team"], "left").select(
        *long.columns, F.coalesce("xg_for", F.lit(0.0)).alias("xg_for"),
        F.coalesce("big_chances", F.lit(0)).alias("big_chances"),
        F.coalesce("pass_accuracy", F.lit(0.0)).alias("pass_accuracy"),
        F.coalesce("progressive", F.lit(0)).alias("progressive_passes"),
        F.coalesce("high_press_pct", F.lit(0.0)).alias("high_press_pct"),
        F.coalesce("crosses", F.lit(0)).alias("crosses"))
    long = cut_lineage(long)
    w5 = mo.team_history_window(-5)
    rolled = long.select("match_id", "is_home", *[F.avg(c).over(w5).alias(f"{c}_avg5") for c in ROLLED])
    home, away = F.col("is_home") == 1, F.col("is_home") == 0
    sides = rolled.groupBy("match_id").agg(
        *[F.max(F.when(home, F.col(f"{c}_avg5"))).alias(f"home_{c}_avg5") for c in ROLLED],
        *[F.max(F.when(away, F.col(f"{c}_avg5"))).alias(f"away_{c}_avg5") for c in ROLLED])
    market = matches.select(
        "match_id", "match_date", "home_team", "away_team", "referee", "ftr",
        (F.col("fthg") + F.col("ftag")).alias("total_goals"),
        "implied_prob_h", "implied_prob_d", "implied_prob_a",
        *[sample_sd(*[F.col(c) for c in ODDS_COLUMNS[o]]).alias(f"bookmaker_spread_{name}")
          for o, name in (("h", "home"), ("d", "draw"), ("a", "away"))],
        market_entropy(F.col("implied_prob_h"), F.col("implied_prob_d"), F.col("implied_prob_a"))
        .alias("market_entropy"))
    table = (market.join(mo.referee_prematch(matches), "match_id", "left")
             .join(mo.team_strength(long, with_goal_difference=True), "match_id", "left")
             .join(sides, "match_id", "left"))
    table = table.select("*", *[(F.col(f"home_{b}") - F.col(f"away_{b}")).alias(d) for b, d in DIFFS])
    table = table.select("match_id", "match_date", "home_team", "away_team", "referee", "ftr", "total_goals", *MATCH_FEATURES)
    return stored_table(table, out_dir or scratch_path(spark, "match_features"))


def stored_table(table: DataFrame, out_dir: str) -> DataFrame:
    """Write ``table`` as Parquet to the new folder ``out_dir`` and read it back."""
    table.write.mode("errorifexists").parquet(out_dir)
    return table.sparkSession.read.schema(table.schema).parquet(out_dir)
