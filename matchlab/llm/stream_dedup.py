"""Exact deduplication as a stream with disk-backed keyed state.

The stream folds arriving documents into one state row per text digest: the
document to keep, where its text lies, and how many documents share the text.
State never expires, lives in RocksDB and is committed to the checkpoint
folder, so a restarted stream goes on where it stopped and a later delivery is
held against everything seen before. Texts themselves never enter the state;
when documents share a digest, their full bytes are compared with those of the
kept document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.llm.corpus import without_blanks
from matchlab.session import cut_lineage, disk_backed_state, scratch_path

SALTS = 16


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without blanks; texts are equal when this is, up to a check of their bytes."""
    return F.sha2(without_blanks(text), 256)


def arriving(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet files under ``path`` as a stream, each row with ``locator``: its file and row number."""
    folder, _, name = path.rstrip("/").rpartition("/")
    schema = spark.read.parquet(path).select("doc_id", "text").schema
    # As a pattern the path may be one file as well as a folder of files.
    return located(spark.readStream.schema(schema).parquet(f"{folder}/[{name[0]}]{name[1:]}"))


def located(files: DataFrame) -> DataFrame:
    """doc_id and text of a Parquet table with ``locator``, the file and row number that hold them."""
    locator = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return files.select("doc_id", "text", locator.alias("locator"))


def fold_into_state(documents: DataFrame, checkpoint: str) -> None:
    """Run the stream over all that has arrived; its state stays in ``checkpoint`` for the next run.

    Of equal texts, the row with the most code points stays, then the smallest
    ``doc_id`` (null last), then the first locator.
    """
    spark = documents.sparkSession
    length = F.length(F.coalesce("text", F.lit("")))
    best = F.min(F.struct((-length).alias("order"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "locator"))
    state = (documents.withColumn("digest", text_digest(F.col("text"))).groupBy("digest")
             .agg(best.alias("keep"), F.count("*").alias("group_size")))
    with disk_backed_state(spark):
        query = (state.writeStream.format("noop").outputMode("update")
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The stream's state: digest, keep_id, locator of the kept text, group_size."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.digest", F.col("value.min.doc_id").alias("keep_id"), F.col("value.min.locator").alias("locator"),
                        F.col("value.count").alias("group_size"))


def resolve_hits(documents: DataFrame, state: DataFrame) -> DataFrame:
    """One row per document of a group of several: doc_id, digest, keep_id, group_size, kept, locator.

    Every text of a group is held against the group's others byte by byte: the
    least and the greatest text must be the same one. Groups are spread over
    ``SALTS`` parts first, so that a text with very many copies is never
    gathered in one task. Two different texts with one digest stop the job.
    """
    salt = F.pmod(F.xxhash64("locator"), F.lit(SALTS)).cast("int")
    hits = state.where("group_size > 1").withColumnRenamed("locator", "keep_locator")
    salted = hits.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    texts = documents.select("doc_id", "locator", without_blanks(F.col("text")).alias("text"))
    members = cut_lineage(texts.withColumns({"digest": F.sha2("text", 256), "salt": salt}).join(salted, ["digest", "salt"]))
    parts = members.groupBy("digest", "salt").agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
    checked = parts.groupBy("digest").agg((F.min("least") == F.max("greatest")).alias("same"))
    clash = checked.where(~F.col("same")).limit(1).collect()
    if clash:
        raise ValueError(f"different texts share the digest {clash[0].digest}")
    return members.select("doc_id", "digest", "keep_id", "group_size", (F.col("locator") == F.col("keep_locator")).alias("kept"), "locator")


def deduplicate(documents: DataFrame, state: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    A text without copies is answered from the state alone. A null text
    counts as empty. Of several rows that repeat the kept ``doc_id`` and text,
    one is kept.
    """
    alone = state.where("group_size = 1").select(F.col("keep_id").alias("doc_id"), "digest", "keep_id", "group_size", F.lit(True).alias("kept"))
    return alone.unionByName(resolve_hits(documents, state).drop("locator")).select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def without_copies(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that stay, one for each text; their columns stay as they are."""
    spark = documents.sparkSession
    path, checkpoint = scratch_path(spark, "dedup-input"), scratch_path(spark, "dedup-state")
    documents.write.parquet(path)
    fold_into_state(arriving(spark, path), checkpoint)
    stored = spark.read.parquet(path)
    copies = resolve_hits(located(stored), read_state(spark, checkpoint)).where(~F.col("kept"))
    copies = copies.select(F.col("locator.file").alias("_copy_file"), F.col("locator.row").alias("_copy_row"))
    same_row = (stored["_metadata.file_path"] == copies["_copy_file"]) & (stored["_metadata.row_index"] == copies["_copy_row"])
    return stored.join(copies, same_row, "left_anti").select(documents.columns)


def deduplicated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the document that stays in its place, the size of its group and its text's digest."""
    path = f"{base_dir.rstrip('/')}/documents.parquet"
    checkpoint = scratch_path(spark, "dedup-state")
    fold_into_state(arriving(spark, path), checkpoint)
    return deduplicate(located(spark.read.parquet(path)), read_state(spark, checkpoint))
