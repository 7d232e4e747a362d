"""Language-model scores from a Brown class bigram model.

Every training word has a class of its own choice. Exchange clustering of the
most frequent words, and of groups of the others that share an ending, gives the
classes to start from. Then, sweep by sweep, each word's neighbours are counted
by class over all texts, and the word moves to the class that suits them best.

A token's probability is that of its class after the previous token's class,
times that of the word in its class. Each class keeps half a count per distinct
word for unseen words, which take the class of their ending.

The most frequent words are scored where the text is read, from a table of
bounded size; the rest are joined with the full counts and classes.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.llm.corpus import read_corpus
from matchlab.session import cut_lineage, scratch_path

ITEM_WORDS, ENDINGS, CLASSES = 1000, 128, 64
LOCAL_WORDS = 200_000
TEXT_END = b""
COUNTED_AT_ONCE = 500_000
SWEEPS = 2
BLOCK_TOKENS = 1_000_000
MOST_BUCKETS = 100_000
PART_WORDS = 50_000  # about so many words choose their class in one task


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII blanks with A-Z as a-z, then the text end."""
    return [*(text or b"").lower().split(), TEXT_END]


def ending(word: bytes) -> int:
    """The group of a word outside the frequent ones: a hash of its last three bytes."""
    return zlib.crc32(word[-3:]) % ENDINGS


def word_counts(documents: DataFrame) -> DataFrame:
    """word and n, its occurrences in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def rows() -> pa.RecordBatch:
            out = pa.record_batch([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])
            seen.clear()
            return out

        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                seen.update(tokens(text.as_py()))
                if len(seen) > COUNTED_AT_ONCE:
                    yield rows()
        yield rows()

    return documents.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def exchange_classes(pairs: np.ndarray, n_classes: int, sweeps: int = 6) -> np.ndarray:
    """The class of each item, from the matrix of how often item follows item.

    Items start in classes by frequency rank. Each in turn moves to the class
    that raises the class bigram likelihood most, until a sweep moves none.
    """
    def gain(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    order = np.argsort(-pairs.sum(axis=1), kind="stable")
    classes = np.empty(len(pairs), int)
    classes[order] = np.arange(len(pairs)) % n_classes
    member = np.eye(n_classes)[classes]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for item in order:
            old, self_pairs = classes[item], pairs[item, item]
            right, left = pairs[item] @ member, pairs[:, item] @ member
            if not right.sum() + left.sum():
                continue
            right[old] -= self_pairs
            left[old] -= self_pairs
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= self_pairs
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            diagonal = np.diag(table)
            value = (gain(table + right) - gain(table)).sum(axis=1) + (gain(table + left[:, None]) - gain(table)).sum(axis=0)
            value += gain(diagonal + right + left + self_pairs) + gain(diagonal) - gain(diagonal + right) - gain(diagonal + left)
            value -= gain(rows + right.sum() + self_pairs) - gain(rows) + gain(columns + left.sum() + self_pairs) - gain(columns)
            best = int(np.argmax(value)) if value.max() > value[old] + 1e-6 else old
            member[item], classes[item] = np.eye(n_classes)[best], best
            table[best] += right
            table[:, best] += left
            table[best, best] += self_pairs
            moved += best != old
        if not moved:
            break
    return classes


@dataclass(frozen=True)
class ClassModel:
    """What scoring needs: tables of bounded size, and the class of every training word as a DataFrame."""

    words: list[bytes]  # the most frequent
    counts: np.ndarray
    classes: np.ndarray  # of ``words``
    total: int
    distinct: int
    class_total: np.ndarray
    class_distinct: np.ndarray
    ending_class: np.ndarray
    step: np.ndarray  # log10 P(class | previous class)
    word_classes: DataFrame  # word, class


def word_key(word: bytes) -> int:
    """60 bits of the word's MD5; ``KEY`` is the same for a column ``word``."""
    return int(hashlib.md5(word).hexdigest()[:15], 16)


KEY = "cast(conv(substring(md5(word), 1, 15), 16, 10) as long)"


def packed(values: np.ndarray) -> bytes:
    """Four-byte numbers, compressed with their first, second, third and fourth bytes apart."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that ``packed`` wrote."""
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 4 * size, codec="zstd", asbytes=True), np.uint8).reshape(4, size)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


class _Places(dict):
    """Numbers words in the order in which they are first met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        return place


def encoded(documents: DataFrame, words: list[bytes]) -> DataFrame:
    """Texts in blocks: the keys and items of a block's distinct words, and each token's place among them."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, places, codes = _Items(words), _Places(), array("i")
        block = TaskContext.get().partitionId() << 32

        def row() -> pa.RecordBatch:
            nonlocal block, codes
            keys = np.fromiter(map(word_key, places), np.int64, len(places))
            item = np.fromiter(map(items.__getitem__, places), np.int16, len(places))
            out = pa.record_batch([pa.array([block]), *[pa.array([x], pa.binary()) for x in (keys.tobytes(), item.tobytes(), packed(np.array(codes)))]], ["block", "keys", "items", "codes"])
            places.clear()
            block, codes = block + 1, array("i")
            return out

        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                codes.extend(map(places.__getitem__, tokens(text.as_py())))
                if len(codes) >= BLOCK_TOKENS:
                    yield row()
        if codes:
            yield row()

    return documents.select("text").mapInArrow(encode, "block long, keys binary, items binary, codes binary")


def follow_counts(blocks: DataFrame, labels: str, kind: type, size: int) -> np.ndarray:
    """How often each label follows each other over all texts; a text starts after a text end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for label, codes in zip(batch.column(labels), batch.column("codes")):
                found = np.frombuffer(label.as_py(), kind).astype(np.int64)[unpacked(codes.as_py())]
                total += np.bincount(np.roll(found, 1) * size + found, minlength=size * size)
        pair = np.flatnonzero(total)
        yield pa.record_batch([pa.array(pair), pa.array(total[pair])], ["pair", "n"])

    found = blocks.select(labels, "codes").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[np.array(found["pair"], np.int64)] = np.array(found["n"])
    return pairs.reshape(size, size)


def chosen_classes(blocks: DataFrame, table: np.ndarray, parts: int) -> DataFrame:
    """The class that suits each word's neighbours best, from ``blocks`` with ``classes`` and their class bigram ``table``.

    Returns block, part, keys and classes: the words of each block in the order
    of their keys, cut into parts, and once for each part (without a block) all its words.
    """
    edges = np.array([(i << 60) // parts for i in range(parts + 1)], np.int64)
    log_table = np.log(table + 0.5)
    log_left, log_right = np.log(table.sum(axis=0) + 0.5 * CLASSES), np.log(table.sum(axis=1) + 0.5 * CLASSES)
    names = ["part", "block", "keys", "cells", "near", "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, keys, codes, classes in zip(*[batch.column(c) for c in ("block", "keys", "codes", "classes")]):
                keys, codes = np.frombuffer(keys.as_py(), np.int64), unpacked(codes.as_py())
                found = np.frombuffer(classes.as_py(), np.uint8)[codes]
                order = np.argsort(keys)
                rank = np.empty(len(keys), np.int64)
                rank[order] = np.arange(len(keys)) * 2 * CLASSES
                at = rank[codes]
                cell, n = np.unique(np.concatenate([at + np.roll(found, 1), at + CLASSES + np.roll(found, -1)]), return_counts=True)
                keys, cells = keys[order], np.bincount(cell // (2 * CLASSES), minlength=len(keys)).astype(np.uint8)
                near = (cell % (2 * CLASSES)).astype(np.uint8)
                word = np.searchsorted(keys, edges)
                first = np.searchsorted(cell, word * 2 * CLASSES)
                rows = [(p, block.as_py(), keys[a:b].tobytes(), cells[a:b].tobytes(), near[c:d].tobytes(), packed(n[c:d]))
                        for p, (a, b, c, d) in enumerate(zip(word, word[1:], first, first[1:])) if a < b]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.int64(), *[pa.binary()] * 4])], names)

    def choose(rows: pa.Table) -> pa.Table:
        keys, cells, near = (np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in zip(names[2:5], (np.int64, np.uint8, np.uint8)))
        n = np.concatenate([unpacked(x) for x in rows["n"].to_pylist()])
        words, word = np.unique(keys, return_inverse=True)
        profile = np.bincount(np.repeat(word, cells) * 2 * CLASSES + near, n, len(words) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
        left, right = profile[:, :CLASSES], profile[:, CLASSES:]
        value = left @ log_table + right @ log_table.T - left.sum(axis=1, keepdims=True) * (log_left + log_right)
        best = value.argmax(axis=1).astype(np.uint8)
        ends = np.cumsum([len(k) // 8 for k in rows["keys"].to_pylist()])
        classes = [c.tobytes() for c in np.split(best[word], ends[:-1])]
        part = rows["part"][0].as_py()
        return pa.table({"block": pa.array([*rows["block"].to_pylist(), None], pa.int64()), "part": pa.array([part] * (len(classes) + 1), pa.int32()),
                         "keys": pa.array([*[None] * len(classes), words.tobytes()], pa.binary()), "classes": pa.array([*classes, best.tobytes()], pa.binary())})

    counted = blocks.select("block", "keys", "codes", "classes").mapInArrow(count, "part int, block long, keys binary, cells binary, near binary, n binary")
    return cut_lineage(counted.groupBy("part").applyInArrow(choose, "block long, part int, keys binary, classes binary"))


def with_classes(blocks: DataFrame, chosen: DataFrame) -> DataFrame:
    """``blocks`` with the chosen class of each of their words."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for keys, found in zip(batch.column("keys"), batch.column("found")):
                classes = np.empty(len(keys.as_py()) // 8, np.uint8)
                classes[np.argsort(np.frombuffer(keys.as_py(), np.int64))] = np.frombuffer(b"".join(f["classes"] for f in found.as_py()), np.uint8)
                out.append(classes.tobytes())
            yield pa.record_batch([*[batch.column(c) for c in ("block", "keys", "codes")], pa.array(out, pa.binary())], ["block", "keys", "codes", "classes"])

    found = chosen.where("block is not null").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "classes"))).alias("found"))
    return blocks.select("block", "keys", "codes").join(found, "block").mapInArrow(place, "block long, keys binary, codes binary, classes binary")


def classes_by_key(chosen: DataFrame) -> DataFrame:
    """key and class of every word."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, classes in zip(batch.column("keys"), batch.column("classes")):
                yield pa.record_batch([pa.array(np.frombuffer(keys.as_py(), np.int64)), pa.array(np.frombuffer(classes.as_py(), np.uint8).astype(np.int32))], ["key", "class"])

    return chosen.where("block is null").select("keys", "classes").mapInArrow(rows, "key long, class int")


class _Items(dict):
    """The item of each word, kept for the words met most recently."""

    def __init__(self, words: list[bytes]):
        super().__init__({w: i for i, w in enumerate(words)})
        self.first = words

    def __missing__(self, word: bytes) -> int:
        if len(self) > COUNTED_AT_ONCE:
            self.clear()
            self.update({w: i for i, w in enumerate(self.first)})
        self[word] = item = len(self.first) + ending(word)
        return item


@contextmanager
def bucketed(blocks: DataFrame, buckets: int) -> Iterator[DataFrame]:
    """``blocks`` stored in buckets by their number, so that joins on it leave the texts where they are.

    The files lie under the session's checkpoint folder. The catalogue entry that
    tells Spark of the buckets lasts as long as the context.
    """
    spark, name = blocks.sparkSession, f"text_blocks_{uuid.uuid4().hex}"
    blocks.write.bucketBy(buckets, "block").option("path", scratch_path(spark, name)).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def fit_class_model(documents: DataFrame, counts: DataFrame) -> ClassModel:
    """Give every word a class and estimate the model from every text and ``counts``, the word counts of the same texts."""
    by_rank = [F.col("word") != TEXT_END, F.desc("n"), "word"]
    first = counts.orderBy(*by_rank).limit(ITEM_WORDS).toArrow()["word"].to_pylist() or [TEXT_END]
    cores, total = documents.sparkSession.sparkContext.defaultParallelism, counts.agg(F.sum("n")).first()[0] or 0
    with bucketed(encoded(documents, first), min(max(cores, total // BLOCK_TOKENS), MOST_BUCKETS)) as blocks:
        return fitted_model(blocks, counts, first)


def fitted_model(blocks: DataFrame, counts: DataFrame, first: list[bytes]) -> ClassModel:
    """The model of the texts in ``blocks``; ``first`` are the words that start with a class of their own choice."""
    by_rank = [F.col("word") != TEXT_END, F.desc("n"), "word"]
    item_class = exchange_classes(follow_counts(blocks, "items", np.int16, len(first) + ENDINGS), CLASSES).astype(np.uint8)

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes = [item_class[np.frombuffer(i.as_py(), np.int16)].tobytes() for i in batch.column("items")]
            yield pa.record_batch([*[batch.column(c) for c in ("block", "keys", "codes")], pa.array(classes, pa.binary())], ["block", "keys", "codes", "classes"])

    classed = blocks.mapInArrow(start, "block long, keys binary, codes binary, classes binary")
    table = follow_counts(classed, "classes", np.uint8, CLASSES)
    parts = 1 + counts.count() // PART_WORDS
    for _ in range(SWEEPS):
        chosen = chosen_classes(classed, table, parts)
        classed = with_classes(blocks, chosen)
        table = follow_counts(classed, "classes", np.uint8, CLASSES)
    known = cut_lineage(counts.withColumn("key", F.expr(KEY)).join(classes_by_key(chosen), "key").select("word", "n", "class"))
    frequent = known.orderBy(*by_rank).limit(LOCAL_WORDS).toArrow()
    total, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in known.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        total[row["class"]], distinct[row["class"]] = row.n, row.v
    share = (table.sum(axis=0) + 1) / (table.sum() + CLASSES)
    follows = (table + 5 * share) / (table.sum(axis=1, keepdims=True) + 5)
    words, seen, classes = frequent["word"].to_pylist(), np.array(frequent["n"], np.int64), np.array(frequent["class"], np.int64)
    if not words:
        words, seen, classes = [TEXT_END], np.zeros(1, np.int64), np.zeros(1, np.int64)
    return ClassModel(words, seen, classes, int(total.sum()), int(distinct.sum()), total, distinct, item_class[len(first):], np.log10(follows), known.select("word", "class"))


def scored(documents: DataFrame, counts: DataFrame, model: ClassModel) -> DataFrame:
    """n_tokens, n_known, base_score and score of every row's whole ``text``, beside its other columns.

    ``base_score`` is the unigram log10 probability with half a count added to
    every word and to one unseen word. A null or empty text is its end alone.
    """
    parts = ["n_tokens", "n_known", "base_score", "score"]
    carried = [c for c in documents.columns if c not in ("text", *parts)]
    kinds = "".join(f", `{c}` {documents.schema[c].dataType.simpleString()}" for c in carried)
    base_total = np.log10(model.total + 0.5 * (model.distinct + 1))
    words, seen, word_class, ending_class, step = model.words, model.counts, model.classes, model.ending_class, model.step
    in_class = -np.log10(model.class_total + 0.5)
    unseen = np.log10(0.5 * model.class_distinct + 0.5) + in_class

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {w: i for i, w in enumerate(words)}
        base = np.log10(seen + 0.5) - base_total
        within = np.where(seen > 0, np.log10(np.maximum(seen - 0.5, 0.5)) + in_class[word_class], unseen[word_class])
        row = (TaskContext.get().partitionId() << 40) - 1
        for batch in batches:
            places, rare, classes = [], [], []
            values = {name: [] for name in parts}
            first = row + 1
            for text in batch.column("text").cast(pa.binary()):
                row += 1
                found = tokens(text.as_py())
                place = np.fromiter((index.get(w, -1) for w in found), np.int64, len(found))
                known = place[place >= 0]
                values["n_tokens"].append(len(found))
                values["n_known"].append(int(np.count_nonzero(seen[known])))
                values["base_score"].append(float(base[known].sum()))
                values["score"].append(float(within[known].sum()))
                classes.append(word_class[place].astype(np.uint8).tobytes())
                at: dict[bytes, array] = {}
                for i in np.flatnonzero(place < 0).tolist():
                    at.setdefault(found[i], array("i")).append(i)
                for word, positions in at.items():
                    places.append(row)
                    rare.append((word, len(positions), positions.tobytes(), int(ending_class[ending(word)])))
            ids = range(first, row + 1)
            # A blank never occurs in a word, so a text's own row matches no count and no key gathers many rows.
            own = [pa.array(ids, pa.int64()), pa.array([b" %d" % i for i in ids], pa.binary()), *[pa.nulls(len(ids), t) for t in (pa.int64(), pa.binary(), pa.int32())]]
            names = ["row", "word", "times", "positions", "ending_class", "classes", *parts, *carried]
            yield pa.record_batch([*own, pa.array(classes, pa.binary()), *[pa.array(values[p]) for p in parts], *[batch.column(c) for c in carried]], names)
            columns = list(zip(*rare)) or [(), (), (), ()]
            kept = [pa.array(places, pa.int64()), *[pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.binary(), pa.int32()))]]
            empty = [pa.nulls(len(places), t) for t in (pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), *[batch.column(c).type for c in carried])]
            yield pa.record_batch([*kept, *empty], names)

    def add_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            sizes = np.array(batch.column("n_tokens"), np.int64)
            starts = np.cumsum(sizes) - sizes
            classes = np.frombuffer(b"".join(batch.column("classes").to_pylist()), np.uint8).copy()
            rare = batch.column("rare")
            found = rare.flatten()
            times = np.array(found.field("times"), np.int64)
            text = np.repeat(np.repeat(starts, np.array(rare.value_lengths(), np.int64)), times)
            classes[text + np.frombuffer(b"".join(found.field("positions").to_pylist()), np.int32)] = np.repeat(np.array(found.field("class"), np.uint8), times)
            steps = np.add.reduceat(step[np.roll(classes, 1), classes], starts)  # each text's last token is a text end, which the next one follows
            yield pa.record_batch([*[batch.column(c) for c in (*carried, *parts[:3])], pa.array(np.array(batch.column("score")) + steps)], [*carried, *parts])

    rows = documents.select("text", *carried).mapInArrow(
        score, f"row long, word binary, times long, positions binary, ending_class int, classes binary, n_tokens long, n_known long, base_score double, score double{kinds}")
    joined = rows.join(counts.join(model.word_classes, "word"), "word", "left").withColumn("class", F.coalesce("class", "ending_class"))
    own = F.col("n_tokens").isNotNull()

    def of_class(values: np.ndarray) -> Column:
        return F.element_at(F.lit(values.tolist()), F.col("class") + 1)

    def added(part: str, rare: Column) -> Column:
        return F.sum(F.when(own, F.col(part)).otherwise(rare)).alias(part)

    summed = joined.groupBy("row").agg(
        *[F.max(F.when(own, F.col(c))).alias(c) for c in carried], F.max("n_tokens").alias("n_tokens"),
        added("n_known", F.when(F.col("n") > 0, F.col("times")).otherwise(0)),
        added("base_score", F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + 0.5) - float(base_total))),
        added("score", F.col("times") * F.coalesce(F.log10(F.col("n") - 0.5) + of_class(in_class), of_class(unseen))),
        F.max("classes").alias("classes"), F.collect_list(F.when(~own, F.struct("class", "times", "positions"))).alias("rare"))
    return summed.drop("row").mapInArrow(add_steps, f"{kinds[2:]}{', ' if carried else ''}n_tokens long, n_known long, base_score double, score double")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log10 probability under a model that four fifths of the documents train."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    documents = read_corpus(spark, base_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    training = documents.where(~F.col("held_out"))
    counts = cut_lineage(word_counts(training))
    model = fit_class_model(training, counts)
    out = scored(documents, counts, model).withColumn("train_tokens", F.lit(model.total).cast("long"))
    return out.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
