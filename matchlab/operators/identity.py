"""Matching event-feed players to fantasy players of the same club.

Tiers, first with any hit wins, all within the club (canonical names):

1. fantasy full name (``first_name second_name``, trimmed) equals the event name;
2. fantasy ``web_name`` equals it;
3. full name equal ignoring case;
4. a non-empty ``second_name`` is contained in the event name;
5. the event name and the full name contain one another.

Ties within a tier go to the candidate sharing the most lower-case words with
the event name, then to the lowest fantasy id.

Every tier is an equi-join on (club, text). The containment tiers join a
name against every substring of the other name (exploded per row, bounded by
the name's length), so no tier compares all players of a club with each
other, and the work grows with the number of players, not with club size
squared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def full_name(first: Column, second: Column) -> Column:
    return F.trim(F.concat_ws(" ", F.coalesce(first, F.lit("")), F.coalesce(second, F.lit(""))))


def substrings(text: Column) -> Column:
    """Distinct non-empty substrings of ``text`` (empty array for empty or null text)."""
    n = F.length(text)
    subs = F.flatten(F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.transform(F.sequence(i, n), lambda j: F.substr(text, i, j - i + 1))))
    return F.when(n > 0, F.array_distinct(subs)).otherwise(F.array().cast("array<string>"))


def words(text: Column) -> Column:
    """Distinct lower-case whitespace-separated words."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != F.lit("")))


def _candidates(ev: DataFrame, fp: DataFrame) -> DataFrame:
    """(player_id, fpl_id, tier) for every tier hit, from equi-joins on club and text."""
    e = ev.select("player_id", "club", "name")
    f = fp.select("fpl_id", "club", "full", "web_name", "second_name")

    def hits(left, right, on, tier):
        return left.join(right, on).select("player_id", "fpl_id", F.lit(tier).alias("tier"))

    t1 = hits(e.withColumnRenamed("name", "_k"), f.withColumnRenamed("full", "_k"), ["club", "_k"], 1)
    t2 = hits(e.withColumnRenamed("name", "_k"), f.withColumnRenamed("web_name", "_k"), ["club", "_k"], 2)
    t3 = hits(e.select("player_id", "club", F.lower("name").alias("_k")),
              f.select("fpl_id", "club", F.lower("full").alias("_k")), ["club", "_k"], 3)
    event_subs = e.select("player_id", "club", F.explode(substrings(F.col("name"))).alias("_k"))
    t4 = hits(event_subs, f.where(F.col("second_name") != "").withColumnRenamed("second_name", "_k"),
              ["club", "_k"], 4)
    full_in_event = hits(event_subs, f.withColumnRenamed("full", "_k"), ["club", "_k"], 5)
    fantasy_subs = f.select("fpl_id", "club", F.explode(substrings(F.col("full"))).alias("_k"))
    event_in_full = hits(e.withColumnRenamed("name", "_k"), fantasy_subs, ["club", "_k"], 5)
    out = t1
    for t in (t2, t3, t4, full_in_event, event_in_full):
        out = out.unionByName(t)
    return out


def identity_map(event_players: DataFrame, fantasy: DataFrame) -> DataFrame:
    """Best fantasy match per event player.

    ``event_players``: (player_id, name, team_name, club) with club the
    canonical club of the event team; players with an empty or null name are
    never matched, nor are fantasy players without any name. ``fantasy``: (fpl_id, first_name, second_name, web_name,
    club).
    """
    ev = event_players.where(F.col("name").isNotNull() & (F.col("name") != ""))
    fp = fantasy.select("fpl_id", "club", "web_name", F.coalesce("second_name", F.lit("")).alias("second_name"),
                        full_name(F.col("first_name"), F.col("second_name")).alias("full"))
    cand = _candidates(ev, fp).distinct()
    scored = (cand.join(ev.select("player_id", "name"), "player_id")
              .join(fp.select("fpl_id", "full"), "fpl_id")
              .withColumn("shared", F.size(F.array_intersect(words(F.col("name")), words(F.col("full"))))))
    best = scored.groupBy("player_id").agg(F.min_by(
        F.struct("fpl_id", "tier", "full"),
        F.struct(F.col("tier"), (-F.col("shared")).alias("_neg_shared"), F.col("fpl_id"))).alias("_b"))
    return (best.join(ev.select("player_id", "name", "club"), "player_id")
            .select("player_id", F.col("_b.fpl_id").alias("fpl_id"), F.col("_b.tier").cast("int").alias("tier"),
                    F.col("name").alias("whoscored_name"), F.col("_b.full").alias("fpl_full_name"),
                    F.col("club").alias("team")))
