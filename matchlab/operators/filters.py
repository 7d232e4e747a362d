"""Row selections and label recodings shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlab.sources.tables import is_true

ATTACKING_HALF = (50.0, 100.0)
# Display labels of coded values: full-time result, venue and fantasy status.
RESULT_LABELS = {"H": "Home win", "D": "Draw", "A": "Away win"}
VENUE_LABELS = {1: "Home", 0: "Away"}
STATUS_LABELS = {"a": "Available", "d": "Doubtful", "i": "Injured", "s": "Suspended", "u": "Unavailable"}


def event_kind(kind: str) -> Column:
    """Condition for shots, goals, misses (a shot that is not a goal) or completed passes."""
    shot, goal = is_true("is_shot"), is_true("is_goal")
    kinds = {
        "shots": shot,
        "goals": goal,
        "misses": shot & ~goal,
        "completed_passes": (F.col("event_type") == "Pass") & (F.col("outcome") == "Successful"),
    }
    return kinds[kind]


def filter_events(events: DataFrame, kind: str | list[str]) -> DataFrame:
    """Events of one kind (see ``event_kind``) or of a list of event types."""
    if isinstance(kind, list):
        return events.where(F.col("event_type").isin(kind))
    return events.where(event_kind(kind))


def pitch_region(events: DataFrame, x=(0.0, 100.0), y=(0.0, 100.0)) -> DataFrame:
    """Events inside an inclusive bounding box of the pitch."""
    return events.where(F.col("x").between(*x) & F.col("y").between(*y))


def complete_cases(df: DataFrame, cols: list[str]) -> DataFrame:
    """``cols`` of the rows where every one is present and finite (infinity counts as missing)."""
    finite = [F.col(c).isNotNull() & ~F.col(c).cast("double").isin(float("inf"), float("-inf")) for c in cols]
    cond = finite[0]
    for c in finite[1:]:
        cond = cond & c
    return df.select(*cols).where(cond)


def recode(col: Column, mapping: dict, keep_unknown: bool = False) -> Column:
    """Map coded values to labels; unmapped codes become null unless ``keep_unknown``."""
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    mapped = F.try_element_at(F.create_map(*pairs), col)
    return F.coalesce(mapped, col.cast("string")) if keep_unknown else mapped


def played_label(minutes: Column) -> Column:
    """'Played' when a player had minutes in the gameweek, else 'Did not play'."""
    return F.when(minutes > 0, F.lit("Played")).otherwise(F.lit("Did not play"))
