"""Match-level views: derived columns, the two-sided team-match table and prior-match features.

Every pre-match feature looks only at earlier matches of the same team (or
referee), in (match_date, match_id) order with undated matches last. These are
window frames partitioned by (league, team) or referee: one partition holds a
club's or a referee's matches, a few hundred rows, so no partition grows with
the number of leagues or seasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRENGTH_GD_WEIGHT = 0.25


def time_order() -> list[Column]:
    """Time order of matches: dated matches first by date, then by id."""
    return [F.col("match_date").asc_nulls_last(), F.col("match_id").asc()]


def match_derived_columns(matches: DataFrame) -> DataFrame:
    """Shots-on-target difference, total goals, goal difference and goals by half, from goal columns."""
    total = F.col("fthg") + F.col("ftag")
    first = F.col("hthg") + F.col("htag")
    return matches.select(
        "match_id",
        (F.col("hst") - F.col("ast")).alias("sot_diff"),
        total.alias("total_goals"),
        (F.col("fthg") - F.col("ftag")).alias("goal_diff"),
        first.alias("first_half_goals"),
        (total - first).alias("second_half_goals"),
    )


def points(goals_for: Column, goals_against: Column) -> Column:
    """3 for a win, 1 for a draw, 0 for a loss."""
    return F.when(goals_for > goals_against, 3).when(goals_for == goals_against, 1).otherwise(0)


def _side(is_home: bool, fields: tuple[str, ...] | None = None) -> Column:
    own, other = ("h", "a") if is_home else ("a", "h")
    shots = {"h": "hs", "a": "as_"}
    gf, ga = (F.col("fthg"), F.col("ftag")) if is_home else (F.col("ftag"), F.col("fthg"))
    columns = [
        F.col("home_team" if is_home else "away_team").alias("team"),
        F.col("away_team" if is_home else "home_team").alias("opponent"),
        F.lit(1 if is_home else 0).alias("is_home"),
        gf.alias("goals_for"), ga.alias("goals_against"),
        F.col(shots[own]).alias("shots_for"), F.col(shots[other]).alias("shots_against"),
        F.col(f"{own}st").alias("sot_for"), F.col(f"{other}st").alias("sot_against"),
        F.col(f"{own}c").alias("corners_for"),
        F.col(f"{own}r").alias("reds_for"),
        F.col(f"{own}y").alias("yellows_for"), F.col(f"{other}y").alias("yellows_against"),
        (F.col(f"{own}y") + 2 * F.col(f"{own}r")).alias("cards_for"),
        points(gf, ga).alias("points"),
    ]
    if fields is not None:
        columns = [c for c, name in zip(columns, TEAM_MATCH_COLUMNS) if name in fields]
    return F.struct(*columns)


TEAM_MATCH_COLUMNS = ["team", "opponent", "is_home", "goals_for", "goals_against", "shots_for",
                      "shots_against", "sot_for", "sot_against", "corners_for", "reds_for",
                      "yellows_for", "yellows_against", "cards_for", "points"]


def team_match_long(matches: DataFrame, keep: tuple[str, ...] = (),
                    fields: tuple[str, ...] | None = None) -> DataFrame:
    """Two rows per match, home view then away view, from one pass over the matches.

    ``keep`` names match columns (e.g. league, match_date) carried onto both rows.
    ``fields`` limits the per-side columns to those named, so the scan reads
    only the match columns they need (the optimiser does not prune struct
    fields through the two-sided explode).
    """
    return matches.select("match_id", *keep, F.inline(F.array(_side(True, fields), _side(False, fields))))


def team_history_window(frame_start, frame_end=-1):
    """Rows of the same (league, team) before the current one, in time order."""
    return (Window.partitionBy("league", "team").orderBy(*time_order())
            .rowsBetween(frame_start, frame_end))


def rolling_form(long: DataFrame, n: int = 5) -> DataFrame:
    """Means over the up-to-``n`` previous matches of the team; null for its first match."""
    w = team_history_window(-n)
    return long.select(
        "match_id", "team",
        F.avg("goals_for").over(w).alias(f"goals_for_avg{n}"),
        F.avg("goals_against").over(w).alias(f"goals_against_avg{n}"),
        F.avg("shots_for").over(w).alias(f"shots_for_avg{n}"),
        F.avg("sot_for").over(w).alias(f"sot_for_avg{n}"),
        F.avg("points").over(w).alias(f"points_avg{n}"),
    )


def momentum(long: DataFrame, short: int = 3, long_n: int = 10, long_min: int = 3) -> DataFrame:
    """Mean goals of the previous ``short`` matches minus that of the previous ``long_n``.

    Needs at least one previous match for the short mean and ``long_min`` for the
    long one; otherwise null.
    """
    ws, wl = team_history_window(-short), team_history_window(-long_n)
    short_mean = F.when(F.count("goals_for").over(ws) >= 1, F.avg("goals_for").over(ws))
    long_mean = F.when(F.count("goals_for").over(wl) >= long_min, F.avg("goals_for").over(wl))
    return long.select("match_id", "team", (short_mean - long_mean).alias("momentum"))


def clutch_ratio(long: DataFrame, goal_timing: DataFrame, n: int = 5, min_prior: int = 2) -> DataFrame:
    """Late goals over early goals in the previous ``n`` matches of the team.

    ``goal_timing`` has (match_id, team_name, late_goals, early_goals); a team
    earns a match's goals when the event team text equals its name exactly.
    Null with fewer than ``min_prior`` previous matches or no early goals.
    """
    g = goal_timing.select("match_id", F.col("team_name").alias("team"), "late_goals", "early_goals")
    rows = long.join(g, ["match_id", "team"], "left").select(
        "match_id", "team", "league", "match_date",
        F.coalesce("late_goals", F.lit(0)).alias("late"), F.coalesce("early_goals", F.lit(0)).alias("early"))
    w = team_history_window(-n)
    late, early = F.sum("late").over(w), F.sum("early").over(w)
    enough = F.count("*").over(w) >= min_prior
    return rows.select("match_id", "team",
                       F.when(enough & (early > 0), late / early).cast("double").alias("clutch_ratio"))


def team_strength(long: DataFrame, gd_weight: float = STRENGTH_GD_WEIGHT,
                  with_goal_difference: bool = False) -> DataFrame:
    """Per match: each side's points and goal difference per game before it, and a rating.

    rating = ppg + 0.25 gdpg over all earlier matches of the team (0 before the
    first). The two sides are folded back to one row per match by a group-by
    on match id. ``with_goal_difference`` adds each side's gdpg.
    """
    w = team_history_window(Window.unboundedPreceding)
    ppg = F.coalesce(F.avg("points").over(w), F.lit(0.0))
    gdpg = F.coalesce(F.avg(F.col("goals_for") - F.col("goals_against")).over(w), F.lit(0.0))
    sides = long.select("match_id", "is_home", ppg.alias("ppg"), gdpg.alias("gdpg"),
                        (ppg + gd_weight * gdpg).alias("rating"))
    home, away = F.col("is_home") == 1, F.col("is_home") == 0
    aggs = [
        F.max(F.when(home, F.col("rating"))).alias("home_strength_rating"),
        F.max(F.when(away, F.col("rating"))).alias("away_strength_rating"),
        F.max(F.when(home, F.col("ppg"))).alias("home_points_per_game_pre"),
        F.max(F.when(away, F.col("ppg"))).alias("away_points_per_game_pre"),
    ]
    if with_goal_difference:
        aggs += [F.max(F.when(home, F.col("gdpg"))).alias("home_goal_diff_per_game_pre"),
                 F.max(F.when(away, F.col("gdpg"))).alias("away_goal_diff_per_game_pre")]
    per_match = sides.groupBy("match_id").agg(*aggs)
    return per_match.withColumn(
        "strength_rating_diff", F.col("home_strength_rating") - F.col("away_strength_rating"))


# Rest days given to a team's first dated match, and the shift that keeps the
# volatility ratio finite when the mean is 0.
FIRST_MATCH_REST_DAYS = 7
VOLATILITY_SHIFT = 0.01


def rest_and_volatility(long: DataFrame, n: int = 5, min_prior: int = 2) -> DataFrame:
    """Per match: each side's days since its previous match and the volatility of its goals.

    Rest days count from the team's previous dated match in time order
    (``FIRST_MATCH_REST_DAYS`` when there is none; null for an undated match).
    Over the previous ``n`` matches of the team: mean goals, sample sd and
    their ratio sd / (mean + 0.01), null with fewer than ``min_prior`` matches.
    The sides are folded back to one row per match by a group-by on match id.
    """
    previous = F.lag("match_date").over(Window.partitionBy("league", "team").orderBy(*time_order()))
    rest = F.when(F.col("match_date").isNotNull(),
                  F.coalesce(F.datediff("match_date", previous), F.lit(FIRST_MATCH_REST_DAYS)))
    w = team_history_window(-n)
    enough = F.count("goals_for").over(w) >= min_prior
    mean = F.when(enough, F.avg("goals_for").over(w))
    sd = F.when(enough, F.stddev_samp("goals_for").over(w))
    sides = long.select("match_id", "is_home", rest.alias("rest"), mean.alias("mean"), sd.alias("sd"))
    aggs = []
    for side, flag in (("home", 1), ("away", 0)):
        on = F.col("is_home") == flag
        aggs += [F.max(F.when(on, F.col("rest"))).alias(f"{side}_rest_days"),
                 F.max(F.when(on, F.col("mean"))).alias(f"{side}_goals_mean{n}"),
                 F.max(F.when(on, F.col("sd"))).alias(f"{side}_goals_sd{n}"),
                 F.max(F.when(on, F.col("sd") / (F.col("mean") + VOLATILITY_SHIFT))).alias(f"{side}_goals_cv{n}")]
    per_match = sides.groupBy("match_id").agg(*aggs)
    return per_match.withColumn("rest_advantage", F.col("home_rest_days") - F.col("away_rest_days"))


def head_to_head(matches: DataFrame) -> DataFrame:
    """Per match: the record of earlier meetings with the same home and away club.

    Earlier means before the match in time order. Counts of meetings and of
    home wins, draws and away wins, the home-win rate and the mean total goals;
    the rate and mean are null before the first meeting. A window per club
    pairing holds only that pairing's meetings.
    """
    w = (Window.partitionBy("home_team", "away_team").orderBy(*time_order())
         .rowsBetween(Window.unboundedPreceding, -1))
    meetings = F.count("*").over(w)
    result = {r: F.coalesce(F.sum((F.col("ftr") == r).cast("int")).over(w), F.lit(0)) for r in "HDA"}
    return matches.select(
        "match_id", "home_team", "away_team",
        meetings.alias("h2h_meetings"),
        result["H"].alias("h2h_home_wins"), result["D"].alias("h2h_draws"), result["A"].alias("h2h_away_wins"),
        F.when(meetings > 0, result["H"] / meetings).alias("h2h_home_win_rate"),
        F.avg((F.col("fthg") + F.col("ftag")).cast("double")).over(w).alias("h2h_total_goals_avg"))


# Weight of a red card against a yellow in the match card intensity.
RED_CARD_WEIGHT = 3


def match_ratios(matches: DataFrame) -> DataFrame:
    """Per match: the home share of shots and of corners, and the card intensity.

    A share is null when neither side had any; intensity counts a red as three yellows.
    """
    def share(home: str, away: str) -> Column:
        return F.try_divide(F.col(home).cast("double"), F.col(home) + F.col(away))

    return matches.select(
        "match_id",
        share("hs", "as_").alias("shots_ratio"),
        share("hc", "ac").alias("corner_ratio"),
        (F.col("hy") + F.col("ay") + RED_CARD_WEIGHT * (F.col("hr") + F.col("ar"))).alias("card_intensity"))


def team_home_advantage(long: DataFrame) -> DataFrame:
    """Per club with home and away matches: mean goals scored and conceded at home and away.

    The club's home advantage is its mean goals at home minus its mean goals away.
    """
    home, away = F.col("is_home") == 1, F.col("is_home") == 0
    per_team = long.groupBy("team").agg(
        F.avg(F.when(home, F.col("goals_for"))).alias("home_goals_avg"),
        F.avg(F.when(home, F.col("goals_against"))).alias("home_conceded_avg"),
        F.avg(F.when(away, F.col("goals_for"))).alias("away_goals_avg"),
        F.avg(F.when(away, F.col("goals_against"))).alias("away_conceded_avg"))
    return (per_team.where(F.col("home_goals_avg").isNotNull() & F.col("away_goals_avg").isNotNull())
            .withColumn("home_advantage", F.col("home_goals_avg") - F.col("away_goals_avg")))


def referee_prematch(matches: DataFrame) -> DataFrame:
    """Per match: the referee's home-win rate, mean goals and card bias over earlier matches.

    A null referee or a first match gets the cold-start values 0, the
    whole-table mean of total goals, and 0.
    """
    total = (F.col("fthg") + F.col("ftag")).cast("double")
    overall = matches.agg(F.avg(total).alias("_overall"))
    # Matches without a referee have no history, so each stands alone.
    w = (Window.partitionBy("referee", F.when(F.col("referee").isNull(), F.col("match_id"))).orderBy(*time_order())
         .rowsBetween(Window.unboundedPreceding, -1))
    earlier = F.count("*").over(w)
    known = F.col("referee").isNotNull() & (earlier > 0)
    rows = matches.select(
        "match_id", "referee",
        F.when(known, F.avg((F.col("ftr") == "H").cast("double")).over(w)).alias("_hw"),
        F.when(known, F.avg(total).over(w)).alias("_goals"),
        F.when(known, F.avg((F.col("ay") - F.col("hy")).cast("double")).over(w)).alias("_bias"))
    return rows.crossJoin(F.broadcast(overall)).select(
        "match_id",
        F.coalesce("_hw", F.lit(0.0)).alias("ref_home_win_rate_pre"),
        F.coalesce("_goals", F.col("_overall")).alias("ref_avg_total_goals_pre"),
        F.coalesce("_bias", F.lit(0.0)).alias("ref_card_bias_pre"))


def referee_bias(matches: DataFrame) -> DataFrame:
    """Whole-table per referee text: matches, home-win share and mean away minus home yellows."""
    return (matches.where(F.col("referee").isNotNull()).groupBy("referee").agg(
        F.count("*").alias("matches"),
        F.avg((F.col("ftr") == "H").cast("double")).alias("home_win_rate"),
        (F.avg("ay") - F.avg("hy")).alias("home_bias")))


def home_scoring(matches: DataFrame) -> DataFrame:
    """Mean home goals per home team, and the unweighted mean over home teams on every row."""
    per_team = matches.groupBy("home_team").agg(F.avg("fthg").alias("home_goals_avg"))
    league = per_team.agg(F.avg("home_goals_avg").alias("league_avg"))
    return per_team.crossJoin(F.broadcast(league))


def time_positions(matches: DataFrame) -> DataFrame:
    """(match_id, position): 0-based place of each match in time order.

    Computed without a global window: matches are counted per day, a running
    total over the (calendar-bounded) days gives each day's offset, and a
    window per day numbers that day's matches. Undated matches form one last
    group ordered by id.
    """
    keyed = matches.select("match_id", "match_date")
    per_day = keyed.groupBy("match_date").agg(F.count("*").alias("_n"))
    day_order = Window.orderBy(F.col("match_date").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_day.select("match_date", F.coalesce(F.sum("_n").over(day_order), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("match_date").orderBy("match_id")) - 1
    numbered = keyed.select("match_id", "match_date", within.alias("_within"))
    joined = numbered.join(F.broadcast(offsets), numbered["match_date"].eqNullSafe(offsets["match_date"]))
    return joined.select("match_id", (F.col("_offset") + F.col("_within")).cast("long").alias("position"))


def walk_forward_folds(positions: DataFrame, folds: int = 5) -> DataFrame:
    """Walk-forward folds over positions 0..n-1: fold i tests a block, trains on all before it.

    With m = n div (folds + 1), fold i tests positions n - (folds + 1 - i) m to
    n - (folds - i) m - 1. Each match is emitted once per fold it takes part in.
    """
    n = positions.count()
    m = n // (folds + 1)
    fold_rows = []
    for i in range(1, folds + 1):
        start, end = n - (folds + 1 - i) * m, n - (folds - i) * m
        fold_rows.append(F.when(F.col("position") < end, F.struct(
            F.lit(i).alias("fold"),
            F.when(F.col("position") >= start, F.lit("test")).otherwise(F.lit("train")).alias("role"))))
    exploded = positions.select("match_id", F.explode(F.array_compact(F.array(*fold_rows))).alias("_f"))
    return exploded.select(F.col("_f.fold").cast("int").alias("fold"), "match_id", F.col("_f.role").alias("role"))
