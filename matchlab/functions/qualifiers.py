"""Event qualifiers: the JSON tag list carried by each event.

Two readings exist and both are kept:

* exact: parse the text as a JSON list and test membership of a tag name;
* substring: search the raw text without parsing, so a longer tag that
  contains the token (``BigChanceCreated`` for ``BigChance``) also matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUALIFIER_SCHEMA = T.ArrayType(
    T.StructType([T.StructField("type", T.StructType([T.StructField("displayName", T.StringType())]))])
)

# Shot flags by exact qualifier name: (output column, tag name).
EXACT_FLAGS = [
    ("is_big_chance", "BigChance"),
    ("is_header", "Head"),
    ("is_right_foot", "RightFoot"),
    ("is_left_foot", "LeftFoot"),
    ("is_counter", "FastBreak"),
    ("from_corner", "FromCorner"),
    ("is_penalty", "Penalty"),
    ("is_volley", "Volley"),
    ("first_touch", "FirstTouch"),
    ("is_set_piece", "SetPiece"),
]

# Event flags by case-sensitive substring of the raw text: (output column, token).
# Head and Penalty are searched with their JSON quotes so longer tags do not match.
SUBSTRING_FLAGS = [
    ("is_big_chance", "BigChance"),
    ("is_header", '"Head"'),
    ("is_right_foot", "RightFoot"),
    ("is_left_foot", "LeftFoot"),
    ("is_counter", "FastBreak"),
    ("from_corner", "FromCorner"),
    ("is_penalty", '"Penalty"'),
    ("is_volley", "Volley"),
    ("first_touch", "FirstTouch"),
    ("is_set_piece", "SetPiece"),
    ("is_through_ball", "ThroughBall"),
    ("is_cross", "Cross"),
]


def qualifier_list(text: Column) -> Column:
    """All non-empty tag names of the qualifier text, in order, repeats kept.

    Only a JSON list counts: null, malformed text and a lone object give an
    empty array (``from_json`` would otherwise wrap a lone object into a list).
    """
    parsed = F.from_json(text, QUALIFIER_SCHEMA)
    names = F.transform(parsed, lambda q: q["type"]["displayName"])
    kept = F.filter(names, lambda n: n.isNotNull() & (n != F.lit("")))
    is_list = F.ltrim(text).startswith("[")
    return F.when(is_list & parsed.isNotNull(), kept).otherwise(
        F.array().cast(T.ArrayType(T.StringType())))


def qualifier_names(text: Column) -> Column:
    """Distinct tag names sorted by code point."""
    return F.array_sort(F.array_distinct(qualifier_list(text)))


def exact_flag(names: Column, tag: str) -> Column:
    """1 when ``tag`` is one of the parsed names, else 0."""
    return F.array_contains(names, F.lit(tag)).cast("int")


def substring_flag(text: Column, token: str) -> Column:
    """1 when the raw qualifier text contains ``token`` (case-sensitive), else 0."""
    return F.coalesce(text.contains(token), F.lit(False)).cast("int")


def exact_flag_columns(names: Column) -> list[Column]:
    return [exact_flag(names, tag).alias(name) for name, tag in EXACT_FLAGS]


def substring_flag_columns(text: Column) -> list[Column]:
    return [substring_flag(text, token).alias(name) for name, token in SUBSTRING_FLAGS]
