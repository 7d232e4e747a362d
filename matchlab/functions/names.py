"""Club-name resolution across providers.

Each provider spells clubs its own way. ``team_aliases`` lists the spellings
seen per source and the club's one canonical name. An alias may name several
clubs (short codes repeat across leagues); then the alias row from the same
source as the table being resolved decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Which alias source speaks for which stored table.
SOURCE_OF_TABLE = {
    "matches": "results",
    "match_events": "events",
    "players": "fantasy",
}


def alias_resolution(aliases: DataFrame, source: str) -> DataFrame:
    """``(alias, resolved)``: the canonical name an alias resolves to for one source.

    An alias with one canonical name resolves to it. An alias with several
    resolves to the canonical of its row from ``source`` when that is unique;
    otherwise it has no row here and the raw name stands.
    """
    overall = aliases.groupBy("alias").agg(
        F.count_distinct("canonical").alias("_n"), F.min("canonical").alias("_any"))
    own = (aliases.where(F.col("source") == source).groupBy("alias")
           .agg(F.count_distinct("canonical").alias("_n_own"), F.min("canonical").alias("_own")))
    resolved = (overall.join(own, "alias", "left")
                .select("alias", F.when(F.col("_n") == 1, F.col("_any"))
                        .when(F.col("_n_own") == 1, F.col("_own")).alias("resolved")))
    return resolved.where(F.col("resolved").isNotNull())


def canonical_names(names: DataFrame, name_col: str, aliases: DataFrame, source: str,
                    out_col: str = "canonical") -> DataFrame:
    """Add ``out_col``: the canonical club of ``name_col``, or the name itself when unknown.

    Comparison is exact: case, spaces and accents count.
    """
    resolved = alias_resolution(aliases, source).withColumnRenamed("alias", "_alias")
    joined = names.join(resolved, names[name_col] == resolved["_alias"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("resolved"), F.col(name_col))).drop(
        "_alias", "resolved")
