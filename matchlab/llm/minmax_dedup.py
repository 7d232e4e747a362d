"""Near-duplicate detection by min-max hashing, confirmed on full shingle sets.

Every hash function gives two signature values, the least and the greatest
hash of a document's shingles, so half the hash evaluations fill the same
number of bands. Documents with equal shingle sets are one node from the start.
Nodes that share a band are compared in two rounds. First each meets the centre
of its band, the node with the fewest shingles of its own, which settles groups
of copies with one comparison a member. Within a component no further comparison
can change the result. In bands that still hold several components, a node is
then described by its differences from the centre. Two nodes of which one isn't
similar to the centre can only be similar to each other if they have more than
about half of a node's differences in common, so only nodes that share one of
their first differences in a fixed order are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.llm.corpus import read_corpus
from matchlab.session import cut_lineage

SHINGLE = 3
SIMILAR_PERCENT = 85
BANDS, ROWS = 30, 5  # at a similarity of 0.8, fewer than one pair in 100,000 shares no band
KEPT_WORDS = 500_000
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


class WordHashes(dict):
    """64-bit hash of each word, kept for the words met most recently."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > KEPT_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` with every input bit spread over all output bits."""
    values = (values ^ (values >> np.uint64(32))) * MIX[3]
    return (values ^ (values >> np.uint64(29))) * MIX[0]


def shingle_set(text: bytes, hashes: WordHashes, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run, an empty one has none.

    A-Z count as a-z, and words end at ASCII blanks.
    """
    words = text.lower().split()
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=1)][:len(words)], np.uint64)
    word = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    runs = len(words) - size + 1
    return np.unique(reduce(lambda acc, i: mixed(acc * MIX[1] + word[i:i + runs]), range(size), np.zeros(runs, np.uint64)))


def band_hashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """One number a band, each from ``ROWS`` least or greatest values under different hash functions."""
    hashed = shingles[None, :] * multipliers[:, None]
    hashed ^= hashed >> np.uint64(31)
    hashed *= MIX[2]
    values = np.concatenate([hashed.min(axis=1), hashed.max(axis=1)]).reshape(BANDS, ROWS)
    start = np.arange(BANDS, dtype=np.uint64)
    return reduce(lambda acc, i: mixed(acc * MIX[1] + values[:, i]), range(ROWS), start).view(np.int64)


def signatures(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, content_key, n_shingles, node (the shingle set's digest) and bands of every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        multipliers = np.random.default_rng(20).integers(1, 2 ** 63, BANDS * ROWS // 2, np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            sizes, nodes, bands = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                found = shingle_set(text.as_py() or b"", hashes, size)
                sizes.append(len(found))
                nodes.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                bands.append(band_hashes(found, multipliers) if len(found) else None)
            yield pa.record_batch([batch.column("doc_id"), batch.column("content_key"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()),
                                   pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "content_key", "n_shingles", "node", "bands"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("content_key"))
    return keyed.mapInArrow(sign, f"doc_id {kind}, content_key long, n_shingles long, node binary, bands array<long>")


def full_sets(documents: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """node and its whole shingle set for the nodes given with the content key of one of their texts."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(text.as_py() or b"", hashes, size).tobytes() for text in batch.column("text").cast(pa.binary())]
            yield pa.record_batch([pa.array([blake2b(s, digest_size=16).digest() for s in sets], pa.binary()), pa.array(sets, pa.binary())], ["node", "shingles"])

    texts = documents.select(F.xxhash64("text").alias("content_key"), "text").join(nodes.select("content_key").distinct(), "content_key")
    # Copies of a text are reduced to one within each task before the shuffle.
    return texts.dropDuplicates(["content_key"]).select("text").mapInArrow(collect, "node binary, shingles binary").dropDuplicates(["node"])


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least ``percent`` percent of their union."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                both = np.count_nonzero(x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y)
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(confirm, "a binary, b binary")


def telling_differences(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The differences from the centre by which a similar member of another component must be found.

    ``members`` has centre, node, root and ``apart``, whether the node is in another
    component than its centre. Returned are centre, shingle, node, root, apart,
    size, ``first`` and ``linked``, whether a node from another component is similar to
    the centre after all; it no longer counts as apart then. Let a node lack l of the centre's c shingles and add a. For
    two nodes x and y with at least ``percent`` p of their union in common, of which
    x isn't similar to the centre, the shared differences number more than
    (100 l + p a) / (100 + p) with l and a of y, and at least
    (p |x| + (100 + p) l - 100 c) / (100 + p) with l of x. If two sets have so many
    elements in common, they share one even among the first elements of each, up to its
    size less that number. ``first`` marks the elements needed by the first of the
    bounds. Added shingles come before lacked ones, as fewer nodes share them.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (apart, left, right) in enumerate(zip(batch.column("apart").to_pylist(), batch.column("left"), batch.column("right"))):
                c, x = (np.frombuffer(v.as_buffer(), np.uint64) for v in (left, right))
                added, lacked = np.setdiff1d(x, c, assume_unique=True), np.setdiff1d(c, x, assume_unique=True)
                differences = np.concatenate([added, lacked])
                first = len(differences) - (100 * len(lacked) + percent * len(added)) // (100 + percent)
                least = max(1, -((100 * len(c) - percent * len(x) - (100 + percent) * len(lacked)) // (100 + percent)))
                both = len(x) - len(added)
                linked = apart and 100 * both >= percent * (len(c) + len(added))
                apart = apart and not linked
                used = differences[:max(first, len(differences) - least + 1) if apart else first].view(np.int64)
                same = batch.slice(i, 1).select(["centre", "node", "root"]).take(pa.array(np.zeros(len(used), int)))
                flags = [pa.array(np.full(len(used), v)) for v in (apart, linked, len(x))]
                yield pa.record_batch([*same.columns, *flags, pa.array(used), pa.array(np.arange(len(used)) < first)],
                                      [*same.schema.names, "apart", "linked", "size", "shingle", "first"])

    left = sets.select(F.col("node").alias("centre"), F.col("shingles").alias("left"))
    both = members.join(left, "centre").join(sets.select("node", F.col("shingles").alias("right")), "node")
    return both.select("centre", "node", "root", "apart", "left", "right").mapInArrow(
        describe, "centre binary, node binary, root binary, apart boolean, linked boolean, size long, shingle long, first boolean")


def shareable_sizes(sets: DataFrame) -> DataFrame:
    """node and ``shareable``, how many of its shingles at least one other node of ``sets`` holds, too."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, shingles in zip(batch.column("node"), batch.column("shingles")):
                found = np.frombuffer(shingles.as_buffer(), np.int64)
                yield pa.record_batch([pa.array(found), pa.array([node.as_py()], pa.binary()).take(pa.array(np.zeros(len(found), int)))], ["shingle", "node"])

    holders = sets.mapInArrow(spread, "shingle long, node binary").groupBy("shingle").agg(F.count("*").alias("holders"), F.min("node").alias("node"))
    alone = holders.where("holders = 1").groupBy("node").agg(F.count("*").alias("alone"))
    return sets.select("node", (F.octet_length("shingles") / 8).alias("size")).join(alone, "node", "left").select("node", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("shareable"))


def components(links: DataFrame) -> DataFrame:
    """node and root (the least node it is linked with, over any number of links) of every linked node.

    Each round points every node's larger neighbours, then the node itself and
    its smaller neighbours, to the least of them, until nothing changes. Links
    are only joined with one row per node, so a node with very many links stays
    spread over tasks.
    """
    def star(links: DataFrame, larger: bool) -> DataFrame:
        both = links.select("a", "b").union(links.select("b", "a")).where("a <> b") if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        joined = both.join(least, "a")
        moved = joined.where("b > a") if larger else joined
        out = moved.select(F.col("b").alias("a"), F.col("root").alias("b"))
        return (out if larger else out.union(least.select("a", "root"))).where("a <> b").distinct()

    state = None
    while True:
        # A node that is the least of its neighbours keeps its links through the first step.
        links = cut_lineage(star(star(links, True), False))
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def near_duplicates(documents: DataFrame, percent: int = SIMILAR_PERCENT, size: int = SHINGLE) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept and the text's content_key.

    Documents are linked when their sets of ``size``-word shingles have at
    least ``percent`` percent of their union in common. ``component_id`` is the
    smallest doc_id reachable over links. A text without words is linked with
    nothing.
    """
    signed = cut_lineage(signatures(documents, size))
    nodes = cut_lineage(signed.where("node is not null").groupBy("node").agg(F.min(F.struct("content_key", "n_shingles", "bands")).alias("s")).select("node", "s.*"))
    rows = nodes.select("node", "content_key", "n_shingles", F.explode("bands").alias("band"))
    several = rows.groupBy("band").agg(F.count("*").alias("members")).where("members > 1").select("band")
    shared = cut_lineage(rows.join(several, "band"))
    sets = cut_lineage(full_sets(documents, shared, size))
    # A shingle that no other of these nodes holds can't be shared, which rules
    # out most pairs of a group whose members each have changes of their own.
    shared = shared.join(shareable_sizes(sets), "node").where(100 * F.col("shareable") >= percent * F.col("n_shingles"))
    closest = F.min(F.struct((-F.col("shareable") / F.col("n_shingles")).alias("order"), "node", "n_shingles", "shareable")).alias("centre")
    shared = cut_lineage(shared.select("band", "node", "n_shingles", "shareable"))
    shared = cut_lineage(shared.join(shared.groupBy("band").agg(closest), "band"))

    def may_link(x: Callable[[str], Column], y: Callable[[str], Column]) -> Column:
        """Whether sizes and shareable shingles leave room for enough similarity."""
        return (((100 + percent) * F.least(x("shareable"), y("shareable")) >= percent * (x("n_shingles") + y("n_shingles")))
                & (100 * F.least(x("n_shingles"), y("n_shingles")) >= percent * F.greatest(x("n_shingles"), y("n_shingles"))))

    first = shared.where((F.col("node") != F.col("centre.node")) & may_link(F.col, lambda c: F.col(f"centre.{c}")))
    links = cut_lineage(similar_pairs(first.select(F.col("centre.node").alias("a"), F.col("node").alias("b")).distinct(), sets, percent))
    found = components(links)

    placed = shared.join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    centres = found.select(F.col("node").alias("_node"), F.col("root").alias("centre_root"))
    placed = cut_lineage(placed.join(centres, F.col("centre.node") == F.col("_node"), "left").drop("_node").withColumn("centre_root", F.coalesce("centre_root", "centre.node")))
    # Some bands lack the middle of their group. Their nodes are described from the node that is the centre of most other bands of
    # their own centre; a single common band may be chance.
    met = placed.groupBy(F.col("node").alias("_node"), F.col("centre.node").alias("middle"), F.col("centre_root").alias("middle_root")).agg(F.count("*").alias("times"))
    middles = met.where("_node <> middle and times > 1").groupBy("_node").agg(F.max(F.struct("times", "middle", "middle_root")).alias("most"))
    mixed_bands = placed.groupBy("band").agg((F.min("root") < F.max("root")).alias("open")).where("open").select("band")
    placed = cut_lineage(placed.join(mixed_bands, "band").drop("shareable"))
    still = shareable_sizes(sets.join(placed.select("node").distinct(), "node", "left_semi"))
    placed = cut_lineage(placed.join(still, "node").where(100 * F.col("shareable") >= percent * F.col("n_shingles")))
    members = (placed.join(middles, F.col("centre.node") == F.col("_node"), "left")
               .select(F.coalesce("most.middle", "centre.node").alias("centre"), "node", "root",
                       (F.col("root") != F.coalesce("most.middle_root", "centre_root")).alias("apart"))
               .where("centre <> node").distinct())
    told = cut_lineage(telling_differences(members, sets, percent))
    x, y = told.where("apart").alias("x"), told.where("first").alias("y")
    across = x.join(y, (F.col("x.centre") == F.col("y.centre")) & (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") != F.col("y.root"))
                    & (~F.col("y.apart") | (F.col("x.first") & (F.col("x.node") < F.col("y.node"))))
                    & (100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size")))
    more = similar_pairs(across.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), sets, percent)
    found = components(links.union(more).union(told.where("linked").select("centre", "node").distinct()))

    labelled = signed.join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = labelled.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    component = F.coalesce("smallest", "doc_id")
    return (labelled.join(smallest, "root", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"), "content_key"))


def without_near_duplicates(documents: DataFrame, percent: int, size: int) -> DataFrame:
    """One row of ``documents`` for each component of near duplicates; their columns stay as they are."""
    dropped = near_duplicates(documents, percent, size).where(~F.col("kept")).select(F.col("doc_id").alias("_id"), F.col("content_key").alias("_key")).distinct()
    return documents.join(dropped, (documents["doc_id"] == dropped["_id"]) & (F.xxhash64(documents["text"]) == dropped["_key"]), "left_anti")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its near-duplicate component and whether it stays."""
    return near_duplicates(read_corpus(spark, base_dir, "documents").select("doc_id", "text")).drop("content_key")
