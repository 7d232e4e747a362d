"""Exact search for the vectors with the highest inner product, by MaxScore over sharded dimension postings.

Every dimension is a term. Its posting list in a shard holds that dimension's
value of each of the shard's vectors, and a query's score bound for it is the
most that any of these values can add to a score. The terms with the smallest
bounds, which together can't lift a vector from nothing to the query's current
k-th best score, are non-essential. Only the essential lists are read in full;
the others are probed for the vectors that can still get among the best.

Shards and groups of queries have fixed sizes. Each shard meets each group in a
task of its own, and a query's best results are merged over its shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlab.llm.corpus import read_corpus
from matchlab.llm.whitening import matrix, usable_vectors
from matchlab.session import cut_lineage

SCALE = 1024
BEST = 10
EVERY = 100
SHARD_ROWS = 65_536
LEAST_ROWS = 4_096  # smaller shards aren't worth a task
QUERY_GROUP = 65_536
# Vectors whose postings are read at once; the k-th best score carries over from one such part to the next.
PART_ROWS = 8_192
PROBED = 8  # non-essential terms between two checks of what is still competitive


class Shard:
    """The postings of some vectors: one row of values a dimension, with the least and greatest of each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        # Whole numbers below 2 ** 53 stay exact as doubles, which multiply faster; beyond that they stay integers.
        size = float(np.abs(vectors.astype(float)).max(initial=0))
        self.postings = np.ascontiguousarray(vectors.T, float if size ** 2 * vectors.shape[1] < 2 ** 53 else np.int64)
        self.least, self.greatest = self.postings.min(axis=1), self.postings.max(axis=1)

    def best(self, query_id: int, query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of this shard and of the given earlier results, by score and then by smaller id."""
        query = query.astype(self.postings.dtype)
        bounds = np.maximum(query * self.least, query * self.greatest)
        order = np.argsort(-np.abs(query) * (self.greatest - self.least), kind="stable")
        # What the terms from each place in this order on can add at most.
        rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
        needed = scores[-1] if len(scores) == k else None
        essential = len(order) if needed is None else int(np.argmax(rest < needed)) if (rest < needed).any() else len(order)
        found = query[order[:essential]] @ self.postings[order[:essential]]
        rows = np.arange(len(self.ids))
        for start in range(essential, len(order), PROBED):
            alive = found + rest[start] >= needed
            rows, found = rows[alive], found[alive]
            terms = order[start:start + PROBED]
            found = found + query[terms] @ self.postings[np.ix_(terms, rows)]
        if needed is None and len(found) > k:
            needed = np.partition(found, len(found) - k - 1)[len(found) - k - 1]  # one more than k, as the query itself may be there
        alive = (self.ids[rows] != query_id) if needed is None else (found >= needed) & (self.ids[rows] != query_id)
        ids, scores = np.append(ids, self.ids[rows[alive]]), np.append(scores, found[alive])
        first = np.lexsort((ids, -scores))[:k]
        return ids[first], scores[first]


def nearest(queries: DataFrame, vectors: DataFrame, k: int = BEST) -> DataFrame:
    """Each query's ``k`` best vectors: query_id, rank (from 1), vec_id and score.

    Both tables have ``vec_id`` and ``x``, an integer vector, all of one length.
    Other columns are ignored. A vector with the query's own id is left out, and
    ties go to the smaller id. With fewer than ``k`` vectors all of them are returned.
    Repeated rows are searched like any others. Rows without an id take no part.
    """
    vectors, queries = (t.where("vec_id is not null").select("vec_id", "x") for t in (vectors, queries))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    rows, asked = vectors.count(), queries.count()
    shards = max(1, -(-rows // SHARD_ROWS), min(cores, rows // LEAST_ROWS))
    groups = max(1, -(-asked // QUERY_GROUP))

    def dealt(parts: int) -> Column:
        """A part for each row by its place in the stored table, so that copies of a row spread, too."""
        return F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    left = vectors.withColumn("shard", dealt(shards)).withColumn("group", every(groups))
    right = queries.withColumn("group", dealt(groups)).withColumn("shard", every(shards))

    def search(key: tuple[pa.Scalar, ...], shard: pa.Table, group: pa.Table) -> pa.Table:
        out = []
        if shard.num_rows and group.num_rows:
            ids, x = shard["vec_id"].to_numpy(), matrix(shard["x"].combine_chunks(), shard.num_rows)
            parts = [Shard(ids[i:i + PART_ROWS], x[i:i + PART_ROWS]) for i in range(0, len(ids), PART_ROWS)]
            for query_id, query in zip(group["vec_id"].to_numpy(), matrix(group["x"].combine_chunks(), group.num_rows)):
                best, scores = np.zeros(0, np.int64), np.zeros(0, parts[0].postings.dtype)
                for part in parts:
                    best, scores = part.best(query_id, query, best, scores, k)
                out.append((np.full(len(best), query_id), best, scores.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    found = left.groupBy("group", "shard").cogroup(right.groupBy("group", "shard")).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = cut_lineage(usable_vectors(read_corpus(spark, base_dir, "embeddings").select("vec_id", "embedding"), SCALE))
    return nearest(vectors.where(F.pmod("vec_id", F.lit(EVERY)) == 0), vectors)
