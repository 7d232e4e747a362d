"""Importance resampling: draws documents that look like a set of target texts.

Runs of words are hashed into buckets. A bucket's gain is the log ratio of its
smoothed share among the target's features to its share among the documents',
a document's weight is the sum of its features' gains, and adding Gumbel noise
to the weights and taking the highest draws documents without replacement in
proportion to their weights' exponentials.

Texts are split, numbered and weighed with Arrow's own kernels, a batch at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from matchlab.llm.corpus import read_corpus
from matchlab.session import cut_lineage

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
# Everything in ASCII but digits and letters ends a word.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SLICE_BYTES = 8_000_000
RANGES = 512


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in consecutive parts of about ``SLICE_BYTES``, at least one text each."""
    ends = np.cumsum(np.maximum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), 1))
    cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, SLICE_BYTES), side="right"))
    for start, end in pairwise([*cuts, len(texts)]):
        yield texts.slice(start, end - start)


def feature_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, the text it is from, and each text's number of words.

    Features are all runs of 1 to ``longest`` consecutive words. A null text has none.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS)
    source = pc.list_parent_indices(lists).to_numpy()
    words = pc.list_flatten(lists)
    real = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(real).dictionary_encode()
    source, words = source[real.to_numpy(zero_copy_only=False)], [w.encode() for w in coded.dictionary.to_pylist()]
    index = coded.indices.to_numpy().astype(np.int64)
    # ``checks`` holds the CRC of every distinct run; longer runs continue that of the run one word shorter.
    checks = np.fromiter(map(crc32, words), np.int64, len(words))
    found, owners, run = [checks[index] % buckets], [source], index
    for size in range(2, longest + 1):
        inside = source[:max(len(source) - size + 1, 0)] == source[size - 1:]
        pairs = (run[:len(inside)] * max(len(words), 1) + index[size - 1:])[inside]
        distinct, codes = np.unique(pairs, return_inverse=True)
        checks = np.fromiter((crc32(b" " + words[p % len(words)], int(checks[p // len(words)])) for p in distinct.tolist()), np.int64, len(distinct))
        run = np.zeros(len(inside), np.int64)
        run[inside] = codes
        found.append(checks[codes] % buckets)
        owners.append(source[:len(inside)][inside])
    return np.concatenate(found), np.concatenate(owners), np.bincount(source, minlength=len(texts))


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch.column("text")):
                total += np.bincount(feature_buckets(part, longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the documents."""
    size, own, wanted = len(documents), int(documents.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (own + size) / ((s + 1) * (wanted + size))))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def with_weights(documents: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """``documents`` with n_words, n_features and weight in place of ``text``; columns of these names are replaced."""
    added = ["n_words", "n_features", "weight"]
    documents = documents.drop(*added)
    kept = [c for c in documents.columns if c != "text"]
    schema = documents.select(kept).schema
    for name in added:
        schema = StructType([*schema, *StructType().add(name, LongType())])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [np.zeros((3, 0), np.int64)]
            for part in slices(batch.column("text")):
                found, owners, words = feature_buckets(part, longest, len(gains))
                order = np.argsort(owners, kind="stable") if longest > 1 else slice(None)
                sizes = np.bincount(owners, minlength=len(part))
                # One zero at the end, so that a last text without features has a place to start.
                summed = np.add.reduceat(np.append(gains[found[order]], 0), np.cumsum(sizes) - sizes)
                new.append(np.stack([words, sizes, np.where(sizes > 0, summed, 0)]))
            yield pa.record_batch([*(batch.column(c) for c in kept), *map(pa.array, np.concatenate(new, axis=1))], [*kept, *added])

    return documents.mapInArrow(weigh, schema)


def ranked(scored: DataFrame, draw: int) -> DataFrame:
    """``scored`` with ``rank``, the place by falling ``score`` and then by doc_id, for the first ``draw`` rows that are ``eligible``.

    Rows are dealt to ranges between quantiles of the score, each numbered in a
    task of its own from the count of all higher ranges on.
    """
    pool = scored.where("eligible")
    edges = sorted(set(pool.approxQuantile("score", [i / RANGES for i in range(1, RANGES)], 0.25 / RANGES))) if draw else []
    inner = [-math.inf, *(edges or [0.0]), math.inf]
    placed = Bucketizer(splits=inner, inputCol="score", outputCol="range").transform(scored.withColumn("score", F.col("score").cast("double")))
    placed = placed.withColumn("score", F.col("score").cast("long")).withColumn("range", F.when(F.col("eligible"), F.col("range").cast("int")))
    sizes = {r["range"]: r["count"] for r in placed.where("eligible").groupBy("range").count().collect()}
    before = [sum(n for at, n in sizes.items() if at > i) for i in range(len(inner) - 1)]
    first = F.get(F.array(*map(F.lit, before)), F.col("range"))
    drawn = F.coalesce(F.col("eligible") & (first < draw), F.lit(False))
    # Rows that can't be drawn need no order and are spread by their id.
    place = Window.partitionBy(F.when(drawn, F.col("range")).otherwise(-1 - F.pmod(F.xxhash64("doc_id", "score"), F.lit(RANGES)))).orderBy(F.desc("score"), "doc_id")
    rank = (F.row_number().over(place) + first).cast("long")
    return placed.withColumn("rank", F.when(drawn & (rank <= draw), rank)).drop("range", "eligible")


def resampled(documents: DataFrame, target: DataFrame, percent: int = PERCENT, longest: int = LONGEST_RUN, buckets: int = BUCKETS,
              least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Every document's n_features, weight, score and rank among those drawn, null for the others.

    ``documents`` has doc_id, text and any further columns, which are kept unless
    a result has their name; ``target`` has text. ``percent`` percent (rounded
    down) of the documents with at least ``least_words`` words are drawn, highest
    scores first, ties to the smaller doc_id. Null and empty texts have no
    features and weight 0. A row without a doc_id has no noise, so its score and
    rank are null and it isn't counted. Repeated rows get the same score and take
    neighbouring ranks.
    """
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    weighed = with_weights(documents.drop("score", "rank", "eligible", "range"), gains, longest)
    head = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((head + 0.5) / 4294967296.0)))
    scored = cut_lineage(weighed.withColumn("score", F.col("weight") + noise)
                         .withColumn("eligible", (F.col("n_words") >= least_words) & F.col("score").isNotNull()).drop("n_words"))
    return ranked(scored, percent * scored.where("eligible").count() // 100)


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark texts."""
    documents = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    return resampled(documents, read_corpus(spark, base_dir, "benchmark"))
