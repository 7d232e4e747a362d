"""Readers for the provider tables and the cleaning every job starts from.

``read_table`` lands a stored table under its declared schema. ``current_matches``
and ``distinct_events`` turn the raw deliveries into the one-row-per-key views
the football logic is defined on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlab import schemas
from matchlab.functions.dates import parse_day_first

# Rows that one task of a large shuffle gets, on average.
ROWS_PER_TASK = 250_000
# Up to this many such tasks, Spark may merge the partitions of a shuffle by their size.
FEW_TASKS = 4


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, table: str) -> DataFrame:
    """Match columns to the declared schema by name.

    Known alternative spellings are renamed, declared columns are cast to their
    declared type (``try_cast``, so bad text becomes null), columns the export
    lacks become nulls, and extra columns are dropped.
    """
    schema = schemas.TABLES[table]
    for alias, name in schemas.COLUMN_ALIASES.get(table, {}).items():
        if alias in df.columns and name not in df.columns:
            df = df.withColumnRenamed(alias, name)
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                col = col.try_cast(field.dataType)
            cols.append(col.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored provider table from Parquet under its declared schema."""
    return conform(spark.read.parquet(table_path(base_dir, name)), name)


def current_matches(matches: DataFrame) -> DataFrame:
    """One row per match id: the version with the latest ``updated_at``.

    Versions of a match with the same ``updated_at`` are exact copies, so any
    one of them is the current row. The rank filter lets Spark keep only the
    best row per id in each map task before the shuffle, so a match delivered
    many times never piles up in one task.
    """
    w = Window.partitionBy("id").orderBy(F.col("updated_at").desc_nulls_last())
    return (matches.withColumn("_version", F.row_number().over(w))
            .where(F.col("_version") == 1).drop("_version"))


def load_current_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current matches with ``id`` renamed ``match_id`` and the date parsed to ``match_date``."""
    m = current_matches(read_table(spark, base_dir, "matches"))
    return with_match_date(m.withColumnRenamed("id", "match_id"))


def with_match_date(matches: DataFrame) -> DataFrame:
    """Replace the text ``date`` with ``match_date`` (DATE), keeping the column position."""
    cols = [parse_day_first(F.col("date")).alias("match_date") if c == "date" else F.col(c)
            for c in matches.columns]
    return matches.select(*cols)


def distinct_events(events: DataFrame, *cols: str) -> DataFrame:
    """Distinct event deliveries, projected to ``id`` and ``cols``.

    Repeated deliveries of an event are exact copies, so de-duplicating the
    projection is the same as de-duplicating whole rows; projecting first lets
    the scan skip every column the job does not use (above all the qualifier
    text). The shuffle is on the full projected row, so no match or team can
    skew it.
    """
    wanted = ["id"] + [c for c in cols if c != "id"]
    return events.select(*wanted).distinct()


def clustered(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` in one partition, in enough partitions to hold at most about ``ROWS_PER_TASK`` rows each.

    Grouping, de-duplicating or joining on these keys (or more) then moves no row again.

    A large table gets a fixed number of partitions. Without one, adaptive execution merges
    partitions up to a size in compressed bytes, and narrow rows compress so well that one
    task would have to hold millions of them.
    """
    parts = -(-df.count() // ROWS_PER_TASK)
    if parts <= FEW_TASKS:
        return df.repartition(*keys)
    return df.repartition(max(parts, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)


def load_events(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """Distinct events of the stored feed, projected to ``id`` and ``cols``."""
    return distinct_events(read_table(spark, base_dir, "match_events"), *cols)


def shots_only(events: DataFrame) -> DataFrame:
    """Shots (``is_shot`` true); a missing shot flag is not a shot."""
    return events.where(F.col("is_shot"))


def is_true(col: str | Column) -> Column:
    """A boolean flag where null counts as false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(False))


def flag(cond: Column) -> Column:
    """0/1 integer flag of a condition; null conditions give 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row de-duplication (repeated API pages, re-sent history rows)."""
    return df.distinct()


def read_csv_table(spark: SparkSession, path: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a headered CSV export of stored table ``name`` under its declared schema.

    Columns are matched by header name and cast with ``try_cast``; ``columns``
    keeps only a subset.
    """
    raw = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    df = conform(raw, name)
    return df.select(*columns) if columns else df


def write_csv(df: DataFrame, out_dir: str) -> None:
    """Write with a header, values kept exactly (no whitespace trimming); nested columns as JSON text."""
    cols = [F.to_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() in ("array", "struct", "map")
            else F.col(f.name) for f in df.schema.fields]
    (df.select(*cols).write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out_dir))


def write_json_lines(df: DataFrame, out_dir: str) -> None:
    """Write rows as UTF-8 JSON Lines."""
    df.write.mode("errorifexists").json(out_dir)


def materialize_or_load(spark: SparkSession, path: str, build, required: list[str]) -> DataFrame:
    """Read the Parquet table at ``path`` if it exists, else build it with ``build()`` and store it there.

    A stored table lacking any ``required`` column is an error: it is never
    replaced, since it may not be this library's to remove.
    """
    from pyspark.errors import AnalysisException
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        build().write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)
    missing = sorted(set(required) - set(stored.columns))
    if missing:
        raise ValueError(f"stored table at {path} lacks columns {missing}")
    return stored
