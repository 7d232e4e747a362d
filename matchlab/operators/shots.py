"""Shot-level features and shot reports.

The two neighbourhood features (defensive pressure and build-up) are band
joins: every shot meets only the events of its own match in a short time
slice. They are written as equi-joins on (match, team or minute, time bucket)
with a residual range predicate, so Spark hashes on the bucket key and adaptive
execution can split a bucket of a match that carries a large share of the feed.
No window ever holds a whole match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlab.functions.dates import match_clock
from matchlab.functions.geometry import distance_to_goal, in_area, is_central
from matchlab.functions.qualifiers import qualifier_list
from matchlab.operators.events import is_completed_pass
from matchlab.sources.tables import clustered, is_true

PRESSURE_RADIUS = 10.0
BUILDUP_SECONDS = 60
DECENTRALIZED_PLAYERS = 3

# Fixed weights of the shot quality index.
QUALITY_WEIGHTS = {"big_chance": 0.38, "in_area": 0.18, "counter": 0.12, "central": 0.10,
                   "distance": 0.22}


def near_moments(events: DataFrame, moments: DataFrame, *keys: str) -> DataFrame:
    """The rows of ``events`` whose ``keys`` also occur in ``moments`` for the same match; a few others may stay.

    Each match's keys become one list of hashes that every task holds, so most
    events are left out before a shuffle. The list grows with the match's
    length, not with its events. Rows that only share a hash are for the
    following join to drop.
    """
    listed = moments.groupBy(F.col("match_id").alias("_match")).agg(F.collect_set(F.hash(*keys)).alias("_hashes"))
    return events.join(F.broadcast(listed), (F.col("match_id") == F.col("_match")) & F.array_contains("_hashes", F.hash(*keys)), "left_semi")


def defensive_pressure(events: DataFrame, radius: float = PRESSURE_RADIUS) -> DataFrame:
    """Per shot: other-team events in the same match and minute within ``radius`` on both axes.

    Any second of the minute counts, before or after the shot; events with no
    team or coordinates are ignored, and so is a shot lacking them (0).
    Coordinates are compared as delivered: each team's frame is its own, so
    this measures closeness in the two teams' mirrored frames.

    Events are keyed by pitch cells as wide as ``radius``, and each shot is sent
    to its own cell and the eight around it. Only events of a minute and strip
    of cells that some shot of the match reaches are moved.

    ``events`` have id, match_id, minute, team_name, x, y and is_shot. They may
    hold repeated deliveries: each event counts once. Repeats are dropped where
    the join brings them together, so every event moves only once.
    """
    located = (F.col("team_name").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull())
    shots = events.where(F.col("is_shot")).select("id", "match_id", "minute", "team_name", "x", "y").distinct()
    s = shots.where(located).select(
        F.col("id").alias("shot_id"), "match_id", "minute",
        F.col("team_name").alias("s_team"), F.col("x").alias("sx"), F.col("y").alias("sy"))
    for cell, at in (("cell_x", "sx"), ("cell_y", "sy")):
        own = F.floor(F.col(at) / radius)
        s = s.withColumn(cell, F.explode(F.sequence(own - 1, own + 1)))
    cells = ["match_id", "minute", "cell_x", "cell_y"]
    others = events.where(located).select(
        "id", "match_id", "minute", F.col("team_name").alias("o_team"),
        F.col("x").alias("ox"), F.col("y").alias("oy"),
        F.floor(F.col("x") / radius).alias("cell_x"), F.floor(F.col("y") / radius).alias("cell_y"))
    o = clustered(near_moments(others, s, "minute", "cell_x"), *cells).distinct().drop("id")
    near = (s.join(o, cells)
            .where((F.col("o_team") != F.col("s_team"))
                   & (F.abs(F.col("ox") - F.col("sx")) < radius)
                   & (F.abs(F.col("oy") - F.col("sy")) < radius))
            .groupBy("shot_id").agg(F.count("*").alias("defensive_pressure")))
    return (shots.select("id").join(near, shots["id"] == near["shot_id"], "left")
            .select("id", F.coalesce("defensive_pressure", F.lit(0)).cast("long").alias("defensive_pressure")))


def buildup_window(events: DataFrame, window_secs: int = BUILDUP_SECONDS) -> DataFrame:
    """Per shot: the shooting team's play in the ``window_secs`` seconds before it.

    Over same-match, same-team events with clock t in [t_shot - 60, t_shot - 1]
    (the shot's own second excluded; the clock ignores the period):
    ``buildup_passes`` completed passes, ``buildup_unique_players`` distinct
    non-null players of any event, ``buildup_decentralized`` 1 if more than 3.
    Shots with no team get zeros.

    Most events outside all windows are left out before any shuffle. The others
    are reduced to one row per match, team and second, and shots of one second
    share one window. Seconds are keyed by clock minute bucket; each window is
    sent to the at most two buckets it touches, so the join output is bounded by
    the seconds of two minutes per window, however busy the match.

    ``events`` have id, match_id, minute, second, team_name, event_type,
    outcome, player_id and is_shot, and may hold repeated deliveries, each of
    which counts once.
    """
    t = match_clock(F.col("minute"), F.col("second"))
    buckets = ["match_id", "team_name", "bucket"]
    plays = events.where(F.col("team_name").isNotNull()).select(
        "id", "match_id", "team_name", t.alias("t"), is_completed_pass().alias("completed"), "player_id",
        F.floor(t / window_secs).alias("bucket"))
    shots = events.where(F.col("is_shot")).select("id", "match_id", "team_name", t.alias("ts")).distinct()

    def touched(width: int) -> Column:
        """One row for each stretch of ``width`` seconds that the window before ``ts`` touches."""
        return F.explode(F.sequence(F.floor((F.col("ts") - window_secs) / width), F.floor((F.col("ts") - 1) / width)))

    windows = shots.drop("id").where(F.col("team_name").isNotNull()).distinct()
    moments = windows.withColumn("bucket", touched(window_secs))
    step = max(1, window_secs // 4)  # shorter than a bucket, to leave out more events
    near = near_moments(plays.withColumn("step", F.floor(F.col("t") / step)), windows.withColumn("step", touched(step)), "team_name", "step")
    seconds = clustered(near.drop("step"), *buckets).distinct().groupBy(*buckets, "t").agg(
        F.count_if("completed").alias("passes"), F.collect_set("player_id").alias("players"))
    inside = (moments.join(seconds, buckets)
              .where(F.col("t").between(F.col("ts") - window_secs, F.col("ts") - 1)))
    per_moment = inside.groupBy("match_id", "team_name", "ts").agg(
        F.sum("passes").alias("buildup_passes"),
        F.size(F.array_distinct(F.flatten(F.collect_list("players")))).alias("buildup_unique_players"))
    out = shots.join(per_moment, ["match_id", "team_name", "ts"], "left")
    players = F.coalesce("buildup_unique_players", F.lit(0)).cast("long")
    return out.select(
        "id",
        F.coalesce("buildup_passes", F.lit(0)).cast("long").alias("buildup_passes"),
        players.alias("buildup_unique_players"),
        (players > DECENTRALIZED_PLAYERS).cast("int").alias("buildup_decentralized"))


def shot_quality_index(shots: DataFrame, max_distance: float) -> DataFrame:
    """Fixed-weight quality index per shot.

    0.38 big chance + 0.18 in area + 0.12 counter + 0.10 central
    + 0.22 (1 - distance / D), D = max(1, largest shot distance), with big
    chance and counter read as exact tag names. A shot with no coordinates has
    no distance, so no index.
    """
    names = qualifier_list(F.col("qualifiers"))
    big = F.array_contains(names, "BigChance").cast("int")
    counter = F.array_contains(names, "FastBreak").cast("int")
    located = F.col("x").isNotNull() & F.col("y").isNotNull()
    area = F.when(located, in_area(F.col("x"))).otherwise(0)
    central = F.when(located, is_central(F.col("y"))).otherwise(0)
    d = max(1.0, max_distance or 0.0)
    w = QUALITY_WEIGHTS
    index = (w["big_chance"] * big + w["in_area"] * area + w["counter"] * counter
             + w["central"] * central
             + w["distance"] * (F.lit(1.0) - distance_to_goal(F.col("x"), F.col("y")) / F.lit(d)))
    return shots.select("id", index.alias("quality_index"))


def largest_shot_distance(shots: DataFrame) -> float | None:
    """The largest goal distance over all shots (one aggregate row to the driver)."""
    return shots.agg(F.max(distance_to_goal(F.col("x"), F.col("y")))).first()[0]


# Distance bands along the pitch, right-closed; the first also holds 0.
ZONE_BANDS = [("[0,33]", 0.0, 33.0), ("(33,67]", 33.0, 67.0), ("(67,85]", 67.0, 85.0),
              ("(85,100]", 85.0, 100.0)]
GRID_X = [50.0, 67.0, 80.0, 90.0, 100.0]
GRID_Y = [0.0, 30.0, 50.0, 70.0, 100.0]


def _band_label(col, edges):
    """Right-closed cell label like '(67,80]' for edges; outside gives null."""
    expr = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        label = f"({lo:g},{hi:g}]"
        cond = (col > lo) & (col <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def conversion_by_zone(shots: DataFrame) -> DataFrame:
    """Goal percentage of shots by x band [0,33], (33,67], (67,85], (85,100]."""
    x = F.col("x")
    band = None
    for label, lo, hi in ZONE_BANDS:
        cond = (x >= lo) & (x <= hi) if lo == 0.0 else (x > lo) & (x <= hi)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    goal = is_true("is_goal")
    return (shots.select(band.alias("band"), goal.alias("goal")).where(F.col("band").isNotNull())
            .groupBy("band").agg(F.count("*").alias("shots"), F.count_if("goal").alias("goals"))
            .withColumn("goal_pct", 100.0 * F.col("goals") / F.col("shots")))


def conversion_grid(shots: DataFrame) -> DataFrame:
    """Goal percentage per occupied right-closed (x, y) cell of the attacking half."""
    goal = is_true("is_goal").cast("int")
    cells = shots.select(_band_label(F.col("x"), GRID_X).alias("x_cell"),
                         _band_label(F.col("y"), GRID_Y).alias("y_cell"), goal.alias("goal"))
    return (cells.where(F.col("x_cell").isNotNull() & F.col("y_cell").isNotNull())
            .groupBy("x_cell", "y_cell")
            .agg(F.count("*").alias("shots"), (100.0 * F.avg("goal")).alias("goal_pct")))


def top_missers(shots: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (player_name, team_name) pairs with the most non-goal shots.

    The top-k is taken per partition before the final merge, so only k rows
    per partition move.
    """
    misses = (shots.where(~is_true("is_goal") & F.col("player_name").isNotNull()
                          & F.col("team_name").isNotNull())
              .groupBy("player_name", "team_name").agg(F.count("*").alias("misses")))
    top = misses.orderBy(F.col("misses").desc(), "player_name", "team_name").limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("misses").desc(), "player_name", "team_name"))
    return top.select(rank.cast("int").alias("rank"), "player_name", "team_name", "misses")


def away_shots(shots: DataFrame, matches: DataFrame) -> DataFrame:
    """Shots taken by the match's away team (exact team text), with goal as 0/1."""
    away = matches.select("match_id", "away_team")
    joined = shots.join(away, (shots["match_id"] == away["match_id"])
                        & (shots["team_name"] == away["away_team"]), "left_semi")
    return joined.select("id", "match_id", "team_name", "player_name", "x", "y",
                         is_true("is_goal").cast("int").alias("is_goal"))
