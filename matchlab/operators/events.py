"""Per-event flags and per-team-match event aggregates.

All aggregates here are plain group-bys on (match_id, team_name), so Spark
combines partial sums in each map task before the shuffle: a match that holds
a large share of the feed is reduced to one row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlab.sources.tables import clustered, flag, is_true

DEFENSIVE_TYPES = ["Tackle", "Interception", "BallRecovery", "BlockedPass", "Clearance"]
# Defensive actions that count toward PPDA (ball recoveries do not).
PPDA_ACTIONS = ["Tackle", "Interception", "BlockedPass", "Clearance"]
ALTITUDE_TYPES = ["Pass", "BallRecovery", "Tackle", "Interception"]
PROGRESSIVE_GAIN = 15.0
HIGH_PRESS_X = 60.0
PPDA_MIN_X = 40.0
LATE_MINUTE = 75
# Names of the summed action flags, in the order of ``action_flag_columns``.
FLAG_SUMS = ["passes", "completed", "progressive", "crosses", "defensive", "high_press"]
# Parts in which a match's events are de-duplicated, so that a match with much of the feed is spread over tasks.
MATCH_SLICES = 32


def is_pass() -> Column:
    return F.col("event_type") == "Pass"


def is_completed_pass() -> Column:
    return is_pass() & (F.col("outcome") == "Successful")


def action_flag_columns() -> list[Column]:
    """The six 0/1 action flags; never null.

    progressive: completed and ``end_x - x >= 15``; cross: a pass whose raw
    qualifier text contains ``Cross``; defensive: tackle, interception, ball
    recovery, blocked pass or clearance; high press: defensive with x > 60.
    """
    defensive = F.col("event_type").isin(DEFENSIVE_TYPES)
    return [
        flag(is_pass()).alias("pass_attempt"),
        flag(is_completed_pass()).alias("pass_completed"),
        flag(is_completed_pass() & (F.col("end_x") - F.col("x") >= PROGRESSIVE_GAIN)).alias("progressive"),
        flag(is_pass() & F.col("qualifiers").contains("Cross")).alias("cross"),
        flag(defensive).alias("defensive"),
        flag(defensive & (F.col("x") > HIGH_PRESS_X)).alias("high_press"),
    ]


def event_action_flags(events: DataFrame, *keep: str) -> DataFrame:
    """One row per event id with the columns ``keep`` and the six action flags.

    ``events`` may hold repeated deliveries. The flags are read first, so the
    qualifier text never enters the shuffle that drops the repeats.
    """
    return clustered(events.select("id", *keep, *action_flag_columns()), "id").distinct()


def team_event_aggregates(events: DataFrame) -> DataFrame:
    """Per (match_id, team_name): sums of the action flags, pass accuracy and high-press share.

    Both shares are fractions, 0 when the denominator is 0. Repeated deliveries
    of an event count once.
    """
    named = events.where(F.col("team_name").isNotNull())
    acts = F.coalesce(is_pass() | F.col("event_type").isin(DEFENSIVE_TYPES), F.lit(False))
    # One number holds an event's flags. Slices of a match bring repeats together and leave few partial sums to move.
    packed = sum((F.shiftleft(column, bit) for bit, column in enumerate(action_flag_columns())), F.lit(0))
    acting = clustered(named.where(acts).select("match_id", "team_name", packed.alias("flags"), "id", F.pmod("id", F.lit(MATCH_SLICES)).alias("slice")),
                       "match_id", "slice").distinct()
    # Other events have no flag and add nothing to the sums, so their repeats may stay; they only keep their team's row.
    others = named.where(~acts).select("match_id", "team_name", F.lit(0).alias("flags"))
    agg = acting.select(others.columns).union(others).groupBy("match_id", "team_name").agg(
        *[F.sum(F.getbit("flags", F.lit(bit))).alias(name) for bit, name in enumerate(FLAG_SUMS)])
    return agg.select(
        "*",
        F.coalesce(F.try_divide(F.col("completed"), F.col("passes")), F.lit(0.0)).alias("pass_accuracy"),
        F.coalesce(F.try_divide(F.col("high_press"), F.col("defensive")), F.lit(0.0)).alias("high_press_pct"),
    )


def pass_decentralization(events: DataFrame) -> DataFrame:
    """Per (match_id, team_name): distinct players with a completed pass (0 when none)."""
    return (events.where(F.col("team_name").isNotNull())
            .groupBy("match_id", "team_name")
            .agg(F.count_distinct(F.when(is_completed_pass(), F.col("player_id"))).alias("passers")))


def altitude_of_play(events: DataFrame) -> DataFrame:
    """Per (match_id, team_name): mean x of passes, recoveries, tackles and interceptions."""
    return (events.where(F.col("team_name").isNotNull())
            .groupBy("match_id", "team_name")
            .agg(F.avg(F.when(F.col("event_type").isin(ALTITUDE_TYPES), F.col("x"))).alias("altitude")))


def goal_timing(events: DataFrame, cut: int = LATE_MINUTE) -> DataFrame:
    """Per (match_id, team_name): goals from minute ``cut`` on, and before it.

    Goals are credited to the event's team; there is no own-goal handling.
    """
    goal = is_true("is_goal")
    return (events.where(F.col("team_name").isNotNull())
            .groupBy("match_id", "team_name")
            .agg(F.count_if(goal & (F.col("minute") >= cut)).alias("late_goals"),
                 F.count_if(goal & (F.col("minute") < cut)).alias("early_goals")))


def ppda(events: DataFrame, min_x: float = PPDA_MIN_X) -> DataFrame:
    """Passes allowed per defensive action, per (match_id, team_name).

    allowed: completed passes with x > ``min_x`` in the match not made by this
    team; a pass with no team counts against both teams. actions: this team's
    tackles, interceptions, blocked passes and clearances with x > ``min_x``.
    ppda = allowed / max(1, actions). Coordinates are compared as delivered,
    without mirroring the two teams' frames.

    One aggregate per (match, team) including the no-team group, then a
    per-match window over those few rows turns own counts into opponent counts.
    """
    deep = F.col("x") > min_x
    per_team = events.groupBy("match_id", "team_name").agg(
        F.count_if(is_completed_pass() & deep).alias("_passes"),
        F.count_if(F.col("event_type").isin(PPDA_ACTIONS) & deep).alias("actions"),
    )
    match_total = F.sum("_passes").over(Window.partitionBy("match_id"))
    return (per_team.withColumn("allowed", match_total - F.col("_passes"))
            .where(F.col("team_name").isNotNull())
            .select("match_id", "team_name", "allowed", "actions",
                    (F.col("allowed") / F.greatest(F.col("actions"), F.lit(1))).cast("double").alias("ppda")))


def distinct_event_players(events: DataFrame) -> DataFrame:
    """One row per event-feed player id: first-seen name and team, and its event count.

    First seen means the lowest (match_id, id) among the player's events with a
    non-empty name; with none, name and team are null.
    """
    named = F.col("player_name").isNotNull() & (F.col("player_name") != "")
    first = F.min_by(F.struct("player_name", "team_name"),
                     F.when(named, F.struct("match_id", "id")))
    return (events.where(F.col("player_id").isNotNull())
            .groupBy("player_id")
            .agg(first.alias("_first"), F.count("id").alias("events"))
            .select("player_id", F.col("_first.player_name").alias("player_name"),
                    F.col("_first.team_name").alias("team_name"), "events"))
