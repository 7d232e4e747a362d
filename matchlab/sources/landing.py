"""Writing the clean tables: the event table laid out by match and the current matches table.

Writes go through Spark's commit protocol, so files appear only when the job
commits and an interrupted write leaves no partial table. They never replace
an existing path: a re-run writes to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab import schemas
from matchlab.functions.dates import DAY_FIRST_PATTERN
from matchlab.sources.tables import ROWS_PER_TASK, clustered, current_matches, with_match_date

# Target rows per written file of the event table.
ROWS_PER_FILE = 2_000_000


def distinct_event_rows(events: DataFrame) -> DataFrame:
    """Distinct event deliveries; repeats are exact copies, nothing else is dropped."""
    return clustered(events, "id").distinct()


def write_events_table(events: DataFrame, out_dir: str, files: int | None = None) -> None:
    """Write the distinct events range-partitioned and sorted by (match_id, id).

    Range partitioning on the pair keeps each file's matches contiguous (tight
    min/max statistics, so a per-match read skips other files) while a match
    holding a large share of the feed is split over several files instead of
    landing in one task. Repeated deliveries share a range, so they are dropped
    there and every row moves only once.
    """
    if files is None:
        files = max(1, events.sparkSession.sparkContext.defaultParallelism, -(-events.count() // ROWS_PER_TASK))
    (events.repartitionByRange(files, "match_id", "id").distinct()
     .sortWithinPartitions("match_id", "id")
     .write.mode("errorifexists").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(out_dir))


def read_events_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed event table under the declared event schema."""
    return spark.read.schema(schemas.MATCH_EVENTS).parquet(path)


def write_current_matches(matches: DataFrame, out_dir: str) -> None:
    """Write one current row per match with ``match_id`` and ``match_date``."""
    current = with_match_date(current_matches(matches).withColumnRenamed("id", "match_id"))
    current.write.mode("errorifexists").parquet(out_dir)


def unparsed_dates(matches: DataFrame) -> DataFrame:
    """Current matches whose date is missing or not a valid D/M/YYYY date, with the reason."""
    m = current_matches(matches)
    parsed = with_match_date(m).select("id", "match_date")
    raw = m.select("id", "date")
    j = raw.join(parsed, "id")
    reason = (F.when(F.col("date").isNull(), "missing")
              .when(~F.col("date").rlike(DAY_FIRST_PATTERN), "bad format or two-digit year")
              .otherwise("not a calendar date"))
    return j.where(F.col("match_date").isNull()).select(
        F.col("id").alias("match_id"), "date", reason.alias("reason"))
