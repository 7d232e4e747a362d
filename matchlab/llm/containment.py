"""Benchmark decontamination: find short test items inside long documents.

A document is far larger than a test item, so their Jaccard similarity says
little; what counts is how much of the item the document contains. Each item is
therefore sketched by the smallest hashes of its shingles, and a document is
asked how many of an item's sketched shingles it holds. Items are partitioned
by size: the sketch grows with the item, and a document is only compared with
items that are small enough to lie in it. Candidates are confirmed on the full
shingle sets.

Everything runs as built-in expressions. The sketches are joined, not
broadcast by hand, so Spark picks the join by their size.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.llm.corpus import read_corpus

SHINGLE = 5
CONTAINED = 0.8
# Sketched shingles for items of up to so many shingles.
SKETCH_SIZES = {64: 16, 1024: 32, None: 64}
# A candidate holds at least this share of the sketch; at a containment of 0.8
# fewer than one in 100,000 pairs stay below it.
CANDIDATE_SHARE = 0.3


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def windows(df: DataFrame, name: str, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Add ``name``: ``combine`` folded over each run of ``SHINGLE`` words of ``_words``.

    A text of fewer words is one run; ``combine`` then gets nulls for the words it lacks.
    """
    count = F.greatest(F.size("_words") - SHINGLE + 1, F.least(F.size("_words"), F.lit(1)))
    return df.withColumn(name, reduce(lambda a, b: F.zip_with(a, b, combine), [F.slice("_words", i + 1, count) for i in range(SHINGLE)]))


def sketches(items: DataFrame) -> DataFrame:
    """item_id, item_size, least_hits and one row per sketched ``shingle`` hash.

    ``items`` has item_id and text. Of rows that repeat an id each text is an
    item of its own. An item of fewer than ``SHINGLE`` words is one shingle, which
    only a document of the same words holds. Items without words match nothing.
    """
    hashed = windows(items.withColumn("_words", words(F.col("text"))), "_hashes", lambda a, b: F.xxhash64(a, b))
    hashed = hashed.select("item_id", F.xxhash64("text").alias("item_text"), F.array_sort(F.array_distinct("_hashes")).alias("hashes"))
    size = F.size("hashes")
    sketch_size = F.coalesce(*[F.when(size <= most, F.lit(k)) for most, k in SKETCH_SIZES.items() if most], F.lit(SKETCH_SIZES[None]))
    least = F.ceil(F.least(sketch_size, size) * CANDIDATE_SHARE)
    return (hashed.where(size > 0).dropDuplicates(["item_id", "item_text"])
            .select("item_id", "item_text", size.alias("item_size"), least.alias("least_hits"), F.explode(F.slice("hashes", 1, sketch_size)).alias("shingle")))


def content_key(text: Column) -> Column:
    """Stands for a document's text, so that rows with equal texts share one search."""
    return F.md5(F.coalesce(text, F.lit("")))


def candidates(documents: DataFrame, items: DataFrame) -> DataFrame:
    """content_key, item_id and item_text of documents that hold enough of an item's sketch."""
    prepared = documents.select(content_key(F.col("text")).alias("content_key"), words(F.col("text")).alias("_words"))
    hashed = windows(prepared, "_hashes", lambda a, b: F.xxhash64(a, b))
    shingles = hashed.select("content_key", F.size("_hashes").alias("size"), F.explode_outer("_hashes").alias("shingle"))
    hits = shingles.join(sketches(items), "shingle")
    hits = hits.groupBy("content_key", "item_id", "item_text").agg(
        F.count_distinct("shingle").alias("hits"), F.max("least_hits").alias("least_hits"), F.max("item_size").alias("item_size"), F.max("size").alias("size"))
    return hits.where((F.col("hits") >= F.col("least_hits")) & (F.col("size") >= CONTAINED * F.col("item_size"))).select("content_key", "item_id", "item_text")


def contained_items(documents: DataFrame, items: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """One row per document and item of which it holds the share ``contained`` or more.

    Returns doc_id, item_id, item_shingles, found_shingles and containment,
    counted on distinct word shingles. Documents without any item have no row;
    a null text counts as empty.
    """
    def joined(a: Column, b: Column) -> Column:
        return F.concat_ws(" ", a, b)

    full = windows(items.withColumn("_words", words(F.col("text"))), "_shingles", joined)
    full = full.select("item_id", F.xxhash64("text").alias("item_text"), F.array_distinct("_shingles").alias("item_set")).dropDuplicates(["item_id", "item_text"])
    pairs = candidates(documents, items).join(full, ["item_id", "item_text"])
    texts = documents.select("doc_id", "text", content_key(F.col("text")).alias("content_key"))
    both = windows(texts.join(pairs, "content_key").withColumn("_words", words(F.col("text"))), "_shingles", joined)
    found = F.size(F.array_intersect("_shingles", "item_set")).cast("long")
    both = both.select("doc_id", "item_id", F.size("item_set").cast("long").alias("item_shingles"), found.alias("found_shingles"))
    both = both.withColumn("containment", F.col("found_shingles") / F.col("item_shingles"))
    return both.where(F.col("containment") >= contained)


def without_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text contains no item; their columns stay as they are."""
    found = contained_items(documents.select(content_key(F.col("text")).alias("doc_id"), "text"), items).select(F.col("doc_id").alias("_found")).distinct()
    return documents.join(found, content_key(documents["text"]) == found["_found"], "left_anti")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the share found."""
    return contained_items(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
