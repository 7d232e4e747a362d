"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every matchlab job relies on: UTC timestamps so dates never shift,
# adaptive execution so shuffle partitions and skewed joins are re-planned at
# run time, and the web UI off.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Streaming state on disk; without file preallocation, which costs megabytes for each of very many small stores.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "matchlab", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with matchlab's defaults.

    On a cluster, pass the cluster master and a shuffle partition count sized so
    one partition of the largest shuffle fits in an executor's memory.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only if none is set.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting
    always wins. A local folder is only made for single-machine sessions.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if current:
        return current
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="matchlab-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the re-read frame.

    Used before iterative work (many model fits over one table) so a lost
    executor recomputes from the checkpoint, not from the raw scan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their keyed state on disk; the session's settings are put back afterwards."""
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the checkpoint folder that no earlier run can have used.

    Nothing is created here: the folder may be one that only Spark's writers
    reach, and they make what they need.
    """
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


ROWS_PER_PARTITION = 100_000


def sized_for_fitting(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Checkpoint ``df`` in about one partition per ``rows_per_partition`` rows.

    An optimiser runs one Spark job per iteration over its input; a table of
    a few thousand matches spread over hundreds of partitions spends most of
    each iteration scheduling empty tasks, while a large table keeps its
    parallelism.
    """
    stored = cut_lineage(df)  # so that counting doesn't run the input's plan a second time
    parts = max(1, min(df.sparkSession.sparkContext.defaultParallelism * 4, -(-stored.count() // rows_per_partition)))
    # Fewer partitions are the stored ones read together; only more need another copy.
    return stored.coalesce(parts) if parts <= stored.rdd.getNumPartitions() else cut_lineage(stored.repartition(parts))
