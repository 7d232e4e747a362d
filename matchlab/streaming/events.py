"""Event feed as a stream: a deduplicated event table and running team-match counts.

Files of event rows land in a folder in arrival order. A Structured Streaming
query reads them, keeps only events whose id is new, writes each micro-batch's
new events to the event table, and its counts per team-match beside it. The ids
seen so far are the stream's keyed state, held on disk, so a micro-batch costs
what its own rows cost, however long the history. Late rows are never dropped
(there is no watermark cut-off); a repeated delivery finds its id already known
and adds nothing.

Each micro-batch writes into folders named by its batch id in overwrite mode.
When a batch is replayed after a failure (Spark re-runs the last uncommitted
batch on restart, from the state before it), it rewrites the same folders with
the same rows, so the tables stay exactly-once. State and progress live in the
query's checkpoint folder, which must be on shared storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab import schemas
from matchlab.session import disk_backed_state

BATCH_COLUMN = "batch_id"
EVENT_COLUMNS = [f.name for f in schemas.MATCH_EVENTS.fields]


@dataclass(frozen=True)
class StreamLayout:
    """Where the stream keeps its output tables and its progress."""

    events_dir: str
    counts_dir: str
    checkpoint_dir: str

    @classmethod
    def under(cls, base: str) -> "StreamLayout":
        base = base.rstrip("/")
        return cls(f"{base}/events", f"{base}/team_match_counts", f"{base}/_progress")


def read_event_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of event rows from Parquet files landing in ``landing_dir``, oldest file first."""
    return (spark.readStream.schema(schemas.MATCH_EVENTS)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .parquet(landing_dir))


def team_match_counts(events: DataFrame) -> DataFrame:
    """Per (match_id, team_name) with a team: events, passes, completed passes, shots, goals, latest arrival."""
    is_pass = F.col("event_type") == "Pass"
    return (events.where(F.col("team_name").isNotNull()).groupBy("match_id", "team_name").agg(
        F.count("*").alias("events"),
        F.count_if(is_pass).alias("passes"),
        F.count_if(is_pass & (F.col("outcome") == "Successful")).alias("completed_passes"),
        F.count_if(F.coalesce(F.col("is_shot"), F.lit(False))).alias("shots"),
        F.count_if(F.coalesce(F.col("is_goal"), F.lit(False))).alias("goals"),
        F.max("received_at").alias("last_received_at")))


def make_batch_writer(layout: StreamLayout):
    """The ``foreachBatch`` function that appends one micro-batch of new events and their counts."""

    def write_batch(new: DataFrame, batch_id: int) -> None:
        stored = f"{layout.events_dir}/{BATCH_COLUMN}={batch_id}"
        new.select(*EVENT_COLUMNS).sortWithinPartitions("match_id", "id").write.mode("overwrite").parquet(stored)
        # Counted from the stored rows: a second pass over the batch would go through the state again.
        (team_match_counts(new.sparkSession.read.schema(schemas.MATCH_EVENTS).parquet(stored)).write.mode("overwrite")
         .parquet(f"{layout.counts_dir}/{BATCH_COLUMN}={batch_id}"))

    return write_batch


def run_event_stream(spark: SparkSession, landing_dir: str, layout: StreamLayout,
                     files_per_batch: int = 1) -> None:
    """Consume every file now in ``landing_dir`` (resuming from saved progress), then stop."""
    with disk_backed_state(spark):
        query = (read_event_stream(spark, landing_dir, files_per_batch).dropDuplicates(["id"]).writeStream
                 .foreachBatch(make_batch_writer(layout))
                 .option("checkpointLocation", layout.checkpoint_dir)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()


def read_event_table(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The deduplicated event table written by the stream."""
    return spark.read.parquet(layout.events_dir).select(*EVENT_COLUMNS)


def read_live_counts(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Running per team-match counts: the per-batch counts summed."""
    parts = spark.read.parquet(layout.counts_dir)
    return parts.groupBy("match_id", "team_name").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("events", "passes", "completed_passes", "shots", "goals")],
        F.max("last_received_at").alias("last_received_at"))
