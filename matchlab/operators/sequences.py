"""What stands before or after an event within its match: the running score, the next touch and possessions.

Events are ordered by minute, second and id. No task orders a whole match:
rows are ordered within a short slice of the clock, and a summary with one row
a slice carries counts or first rows from slice to slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlab.operators.events import is_completed_pass
from matchlab.sources.tables import is_true


def shot_game_state(events: DataFrame) -> DataFrame:
    """Per shot: its team's goals and the others' before it, and whether the team was ahead.

    ``events`` are distinct events with id, match_id, minute, second, team_name,
    is_shot and is_goal. A goal counts for its team and not towards its own row. A
    shot without a team has no score.
    """
    goal = (is_true("is_goal") & F.col("team_name").isNotNull()).cast("long")
    rows = events.select("id", "match_id", "minute", "second", "team_name", is_true("is_shot").alias("is_shot"), goal.alias("goal"))
    rows = rows.where(F.col("is_shot") | (F.col("goal") == 1))
    moment = ["match_id", "minute", "second"]
    # Goals in the seconds before this one, by one row for each second and team.
    seconds = rows.groupBy(*moment, "team_name").agg(F.sum("goal").alias("now"))
    up_to = Window.orderBy("minute", "second").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    all_now = F.sum("now").over(Window.partitionBy(*moment))
    seconds = seconds.select(
        *moment, "team_name",
        (F.sum("now").over(Window.partitionBy("match_id", "team_name").orderBy("minute", "second")) - F.col("now")).alias("own_earlier"),
        (F.sum("now").over(up_to.partitionBy("match_id")) - all_now).alias("all_earlier"))
    # Goals of the same second with a smaller id.
    before = (Window.unboundedPreceding, -1)
    own = F.coalesce(F.sum("goal").over(Window.partitionBy(*moment, "team_name").orderBy("id").rowsBetween(*before)), F.lit(0))
    both = F.coalesce(F.sum("goal").over(Window.partitionBy(*moment).orderBy("id").rowsBetween(*before)), F.lit(0))
    shots = rows.withColumn("own_now", own).withColumn("all_now", both).where("is_shot")
    scored = shots.join(seconds, [*moment, "team_name"], "left")
    goals_for = F.col("own_earlier") + F.col("own_now")
    goals_against = F.col("all_earlier") + F.col("all_now") - goals_for
    state = F.when(goals_for > goals_against, "winning").when(goals_for == goals_against, "drawing").when(goals_for < goals_against, "losing")
    return scored.select("id", "match_id", goals_for.alias("goals_for"), goals_against.alias("goals_against"), state.alias("game_state"))


def pass_receivers(events: DataFrame) -> DataFrame:
    """Completed passes with their receiver: id, match_id, team_name, passer_id and receiver_id.

    The receiver is the player of the match's very next event, if that is another
    player of the same team. Events without a team or player are passed over.
    """
    named = events.where(F.col("team_name").isNotNull() & F.col("player_id").isNotNull())
    order = ["second", "id"]
    rows = named.select("id", "match_id", "minute", "second", "team_name", "player_id", is_completed_pass().alias("completed"))
    touch = F.struct("team_name", "player_id")
    rows = rows.withColumn("next", F.lead(touch).over(Window.partitionBy("match_id", "minute").orderBy(*order)))
    # The last event of a minute is followed by the first of the next minute that has any.
    firsts = named.groupBy("match_id", "minute").agg(F.min_by(touch, F.struct(*order)).alias("first"))
    firsts = firsts.select("match_id", "minute", F.lead("first").over(Window.partitionBy("match_id").orderBy("minute")).alias("first"))
    passes = rows.where("completed").join(firsts, ["match_id", "minute"]).withColumn("next", F.coalesce("next", "first"))
    received = (F.col("next.team_name") == F.col("team_name")) & (F.col("next.player_id") != F.col("player_id"))
    return passes.where(received).select("id", "match_id", "team_name", F.col("player_id").alias("passer_id"), F.col("next.player_id").alias("receiver_id"))


def pass_network(events: DataFrame) -> DataFrame:
    """Received passes per match, team, passer and receiver."""
    return pass_receivers(events).groupBy("match_id", "team_name", "passer_id", "receiver_id").agg(F.count("*").alias("passes"))


def possessions(events: DataFrame) -> DataFrame:
    """One row per possession: an unbroken run of touches by one team within a period.

    ``events`` are distinct events with id, match_id, period, minute, second,
    team_name, player_id, event_type, outcome, is_touch, is_shot and is_goal.
    Events that are no touch, or have no team, neither count nor break a run.
    """
    minute = ["match_id", "period", "minute"]
    place = F.struct("second", "id")
    clock = F.col("minute").cast("long") * 60 + F.col("second")
    touches = events.where(is_true("is_touch") & F.col("team_name").isNotNull())
    # Runs are numbered within their minute, then by the runs that began in earlier minutes.
    in_minute = Window.partitionBy(*minute).orderBy("second", "id")
    changed = F.coalesce(F.lag("team_name").over(in_minute) != F.col("team_name"), F.lit(False)).cast("long")
    rows = touches.withColumn("changed", changed).withColumn("run", F.sum("changed").over(in_minute))
    minutes = rows.groupBy(*minute).agg(F.min_by("team_name", place).alias("first"), F.max_by("team_name", place).alias("last"), F.sum("changed").alias("changes"))
    in_period = Window.partitionBy("match_id", "period").orderBy("minute")
    begins = F.coalesce(F.lag("last").over(in_period) != F.col("first"), F.lit(False)).cast("long")
    minutes = minutes.withColumn("begins", begins)
    before = F.sum(F.col("begins") + F.col("changes")).over(in_period) - F.col("changes")
    numbered = rows.join(minutes.select(*minute, before.alias("before")), minute).withColumn("run", F.col("run") + F.col("before"))
    moment = F.struct("minute", "second", "id")
    return numbered.groupBy("match_id", "period", "run", "team_name").agg(
        F.min_by("id", moment).alias("first_event_id"), F.max_by("id", moment).alias("last_event_id"), F.count("*").alias("touches"),
        F.count_if(is_completed_pass()).alias("completed_passes"), F.count_distinct("player_id").alias("players"),
        F.count_if(is_true("is_shot")).alias("shots"), F.count_if(is_true("is_goal")).alias("goals"), (F.max(clock) - F.min(clock)).alias("seconds"),
    ).select("first_event_id", "last_event_id", "match_id", "period", "team_name", "touches", "completed_passes", "players", "shots", "goals", "seconds")
