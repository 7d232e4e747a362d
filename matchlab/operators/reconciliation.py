"""Which side of a match an event-feed team is, and whether both feeds agree on the match.

The two providers spell clubs differently. A spelling stands for itself and for
every club name that the alias table gives it; two spellings fit if they stand
for a common name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlab.operators.matches import team_match_long
from matchlab.sources.tables import is_true


def with_names(df: DataFrame, col: str, aliases: DataFrame, out_col: str) -> DataFrame:
    """Add ``out_col``: the names that the spelling in ``col`` stands for; null for a null spelling."""
    known = aliases.groupBy(F.col("alias").alias(col)).agg(F.collect_set("canonical").alias(out_col))
    names = F.array_union(F.array(col), F.coalesce(out_col, F.array().cast("array<string>")))
    return df.join(known, col, "left").withColumn(out_col, F.when(F.col(col).isNotNull(), names))


def team_sides(teams: DataFrame, matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """(match_id, team_name, is_home) for every event-feed team that fits exactly one side of its match.

    ``teams`` has one row per match_id and team_name.
    """
    sides = with_names(with_names(matches.select("match_id", "home_team", "away_team"), "home_team", aliases, "home_names"),
                       "away_team", aliases, "away_names").select("match_id", "home_names", "away_names")
    fits = with_names(teams.select("match_id", "team_name"), "team_name", aliases, "names").join(sides, "match_id")
    home, away = F.arrays_overlap("names", "home_names"), F.arrays_overlap("names", "away_names")
    return fits.where(home != away).select("match_id", "team_name", home.cast("int").alias("is_home"))


def feed_reconciliation(events: DataFrame, matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per match and side: goals and shots of the results export beside those of the event feed.

    ``events`` are distinct events with id, match_id, team_name, is_goal and
    is_shot. Matches without any event have null feed counts.
    """
    teams = events.groupBy("match_id", "team_name").agg(
        F.count_if(is_true("is_goal")).alias("goals"), F.count_if(is_true("is_shot")).alias("shots"))
    placed = teams.join(team_sides(teams, matches, aliases), ["match_id", "team_name"])
    feed = placed.groupBy("match_id", "is_home").agg(F.sum("goals").alias("goals"), F.sum("shots").alias("shots"))
    seen = teams.select("match_id").distinct().withColumn("seen", F.lit(True))
    export = team_match_long(matches, fields=("team", "is_home", "goals_for", "shots_for"))
    out = export.join(seen, "match_id", "left").join(feed, ["match_id", "is_home"], "left")
    out = out.select("match_id", "is_home", "team", F.col("goals_for").cast("long").alias("export_goals"),
                     F.when(F.col("seen"), F.coalesce("goals", F.lit(0))).alias("feed_goals"), F.col("shots_for").cast("long").alias("export_shots"),
                     F.when(F.col("seen"), F.coalesce("shots", F.lit(0))).alias("feed_shots"))
    agrees = (F.col("export_goals") == F.col("feed_goals")) & (F.col("export_shots") == F.col("feed_shots"))
    return out.withColumn("agrees", F.coalesce(agrees, F.lit(False)).cast("int"))
