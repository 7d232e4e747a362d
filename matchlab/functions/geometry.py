"""Shot geometry on the 0-100 pitch, relative to the acting team.

x = 100 is the opponent's goal line and the goal centre is (100, 50). Distances
are in pitch units, not metres.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GOAL_X = 100.0
GOAL_Y = 50.0
AREA_X = 83.0          # x beyond this is inside the penalty area
CENTRAL_Y = (33.0, 67.0)  # inclusive central corridor


def distance_to_goal(x: Column, y: Column) -> Column:
    return F.sqrt(F.pow(F.lit(GOAL_X) - x, 2) + F.pow(F.lit(GOAL_Y) - y, 2))


def angle_to_goal(x: Column, y: Column) -> Column:
    """Absolute bearing to the goal centre in radians; 0 on the centre line."""
    return F.abs(F.atan2(F.lit(GOAL_Y) - y, F.lit(GOAL_X) - x))


def in_area(x: Column) -> Column:
    return F.coalesce((x > AREA_X).cast("int"), F.lit(0))


def is_central(y: Column) -> Column:
    return F.coalesce(y.between(*CENTRAL_Y).cast("int"), F.lit(0))


def shot_geometry_columns(x: Column, y: Column) -> list[Column]:
    """distance, angle, squared distance, distance x angle and the two zone flags.

    A missing coordinate gives null measures and 0 flags.
    """
    dist = distance_to_goal(x, y)
    ang = angle_to_goal(x, y)
    return [
        dist.alias("distance_to_goal"),
        ang.alias("angle_to_goal"),
        (dist * dist).alias("dist_squared"),
        (dist * ang).alias("dist_angle"),
        F.when(y.isNull(), F.lit(0)).otherwise(in_area(x)).alias("is_in_area"),
        F.when(x.isNull(), F.lit(0)).otherwise(is_central(y)).alias("is_central"),
    ]


def goalmouth_zone(gy: Column, gz: Column) -> Column:
    """Nine-cell zone where the shot crossed the goal line, e.g. ``left_low``.

    Horizontal: left below 33, right above 67, else center. Vertical: low below
    33, high above 67, else mid. Either coordinate missing gives ``unknown``.
    """
    horizontal = F.when(gy < 33, "left").when(gy > 67, "right").otherwise("center")
    vertical = F.when(gz < 33, "low").when(gz > 67, "high").otherwise("mid")
    return F.when(gy.isNull() | gz.isNull(), F.lit("unknown")).otherwise(
        F.concat_ws("_", horizontal, vertical))


# Zone labels in sorted order, used for one-hot columns.
GOALMOUTH_ZONES = sorted(
    [f"{h}_{v}" for h in ("left", "center", "right") for v in ("low", "mid", "high")] + ["unknown"])
