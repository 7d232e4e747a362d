"""Token counts by a finite-state transducer compiled from a byte-pair vocabulary.

How far a text is tokenized can be described by the positions where a piece
may still begin: the characters since then, the token before it and how many
tokens separate it from the end. Such descriptions are the transducer's
states. A transition reads one character and emits the change in the token
count, which may be negative when characters join into one token. States are
compiled when a text first reaches them and are kept for the worker's life.

A space after another character always begins a new token, so the transducer
is back in its start state there. What a stretch of text does to the count is
therefore its count between the outermost spaces and the open ends on both
sides. These maps compose associatively, so the chunks of a long text are
counted in separate tasks and their maps composed in a tree.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.llm.corpus import read_corpus

SPACE = "▁"
CHUNK = 1 << 16
# Neighbouring chunk maps that one task composes; a text has fewer than NEIGHBOURS ** 2 chunks.
NEIGHBOURS = 256
# A worker's caches are emptied beyond these sizes; counts don't depend on them.
KEPT_WORDS, KEPT_STATES, KEPT_NEIGHBOURS = 400_000, 300_000, 400_000
TOKEN_LIMIT = 4096


class TokenTransducer:
    """Counts the tokens of texts as the sentencepiece model in ``model_path`` gives them."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.scores):
            raise ValueError("a piece of this model spans a space between words")
        self.prefixes = {piece[:i] for piece in self.scores for i in range(1, len(piece))}
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.words = _WordCounts(self)
        self.compile_start()

    def compile_start(self) -> None:
        """Forget all states but the start."""
        self.numbers = {(("", "", 0),): 0}
        self.states = [(("", "", 0),)]
        self.moves: list[dict[str, tuple[int, int]]] = [{}]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging leaves ``left`` and ``right`` as two tokens when they stand side by side."""
        known = self.neighbours.get((left, right))
        if known is None:
            if len(self.neighbours) > KEPT_NEIGHBOURS:
                self.neighbours.clear()
            parts = list(left + right)
            while True:
                joined = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
                if not joined:
                    break
                i = min(joined)[1]
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            known = self.neighbours[left, right] = parts == [p for p in (left, right) if p]
        return known

    def compile_move(self, state: int, char: str) -> tuple[int, int]:
        """The state after reading ``char`` and the change in the token count."""
        if char in self.scores:
            token, emitted = next((since + char, count + 1) for since, before, count in self.states[state]
                                  if since + char in self.scores and self.may_follow(before, since + char))
        else:
            token, emitted = char, len(char.encode("utf-8"))
        begun = [(since + char, before, count - emitted) for since, before, count in self.states[state] if since + char in self.prefixes]
        reached = (*begun, ("", token, 0))
        if reached not in self.numbers:
            self.numbers[reached] = len(self.states)
            self.states.append(reached)
            self.moves.append({})
        self.moves[state][char] = move = self.numbers[reached], emitted
        return move

    def run(self, text: str) -> int:
        """Tokens of ``text``, whose spaces are written as the model's space mark."""
        if len(self.states) > KEPT_STATES:
            self.compile_start()
        state = total = 0
        for char in text:
            state, emitted = self.moves[state].get(char) or self.compile_move(state, char)
            total += emitted
        return total

    def count(self, text: str) -> int:
        """Tokens of ``text``; none for an empty one."""
        if not text:
            return 0
        text = " " + text.replace(SPACE, " ")  # the model writes both alike, and a text starts as after a space
        whole = reduce(self.compose, map(self.chunk_map, chunks(text)))
        return whole.inner + self.closed(whole.tail)

    def closed(self, stretch: str) -> int:
        """Tokens of a stretch that begins with spaces and ends where the next space or the end follows."""
        return self.run(stretch.replace(" ", SPACE))

    def chunk_map(self, chunk: str) -> ChunkMap:
        """What ``chunk`` does to the count, wherever in a text it stands."""
        if "  " in chunk:
            head = re.match("[^ ]*", chunk)[0]
            parts = re.findall(" +[^ ]*", chunk[len(head):])
            return ChunkMap(head, sum(map(self.closed, parts[:-1])), parts[-1])
        head, *words = chunk.split(" ")
        if not words:
            return ChunkMap(head, 0, None)
        return ChunkMap(head, sum(map(self.words.__getitem__, words[:-1])), " " + words[-1])

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks together."""
        if left.tail is None:
            return ChunkMap(left.head + right.head, right.inner, right.tail)
        if right.tail is None:
            return ChunkMap(left.head, left.inner, left.tail + right.head)
        return ChunkMap(left.head, left.inner + self.closed(left.tail + right.head) + right.inner, right.tail)


def chunks(text: str) -> Iterator[str]:
    """``text`` in pieces of ``CHUNK`` characters or a little more, none but the first beginning with a space."""
    start = 0
    while start < len(text):
        end = start + CHUNK
        while end < len(text) and text[end] == " ":
            end += 1
        yield text[start:end]
        start = end


class ChunkMap(NamedTuple):
    """Text before the first space, tokens of the closed words, and text from the last run of spaces on (None without a space)."""

    head: str
    inner: int
    tail: str | None


class _WordCounts(dict):
    """Token counts of words after one space, filled by the transducer."""

    def __init__(self, transducer: TokenTransducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, word: str) -> int:
        if len(self) > KEPT_WORDS:
            self.clear()
        self[word] = n = self.transducer.run(SPACE + word)
        return n


@lru_cache(maxsize=1)
def worker_transducer(model_path: str) -> TokenTransducer:
    """The transducer that a worker keeps for all its tasks."""
    return TokenTransducer(model_path)


def with_token_counts(documents: DataFrame, model_path: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every row's whole ``text``; null counts as empty.

    Texts of up to ``CHUNK`` characters are counted where they are read. The chunks
    of longer ones are spread over tasks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = worker_transducer(model_path)
        for batch in batches:
            text = batch.column("text")
            tokens = pa.array([transducer.count(t.as_py()) for t in text], pa.int64())
            yield pa.record_batch([batch.column("doc_id"), pc.binary_length(text).cast(pa.int64()), tokens], ["doc_id", "n_bytes", "n_tokens"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > CHUNK
    short = texts.where(~is_long).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    long = texts.where(is_long).withColumn("text_key", F.sha2("text", 256))
    counts = long_text_counts(long.select("text_key", "text"), model_path)
    return short.unionByName(long.select("doc_id", "text_key", F.octet_length("text").cast("long").alias("n_bytes")).join(counts, "text_key").drop("text_key"))


def long_text_counts(texts: DataFrame, model_path: str) -> DataFrame:
    """text_key and n_tokens of each distinct text, from text_key and ``text``.

    Each chunk's map is made by itself. Runs of ``NEIGHBOURS`` maps are then composed
    side by side, and their results once more, which covers the longest text that
    a row can hold.
    """

    def as_batch(keys: pa.Array, parts: pa.Array, maps: list[ChunkMap]) -> pa.RecordBatch:
        columns = [pa.array(values, kind) for values, kind in zip(zip(*maps), (pa.string(), pa.int64(), pa.string()))]
        return pa.record_batch([keys, parts, *columns], ["text_key", "part", *ChunkMap._fields])

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = worker_transducer(model_path)
        for batch in batches:
            if batch.num_rows:
                yield as_batch(batch.column("text_key"), batch.column("part"), [transducer.chunk_map(c.as_py()) for c in batch.column("chunk")])

    def compose_run(key: tuple[pa.Scalar, pa.Scalar], run: pa.Table) -> pa.Table:
        maps = [ChunkMap(**row) for row in run.sort_by("part").select(ChunkMap._fields).to_pylist()]
        whole = reduce(worker_transducer(model_path).compose, maps)
        return pa.Table.from_batches([as_batch(pa.array([key[0].as_py()]), pa.array([key[1].as_py()], pa.int64()), [whole])])

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = worker_transducer(model_path)
        for batch in batches:
            tokens = [inner.as_py() + transducer.closed(tail.as_py()) for inner, tail in zip(batch.column("inner"), batch.column("tail"))]
            yield pa.record_batch([batch.column("text_key"), pa.array(tokens, pa.int64())], ["text_key", "n_tokens"])

    # The same chunks as those of ``chunks``.
    marked = F.concat(F.lit(" "), F.translate("text", SPACE, " "))
    pieces = F.regexp_extract_all(marked, F.lit(f"(?s).{{1,{CHUNK}}} *"), F.lit(0))
    parts = texts.select("text_key", F.posexplode(pieces).alias("part", "chunk")).withColumn("part", F.col("part").cast("long"))
    schema = "text_key string, part long, head string, inner long, tail string"
    # A stated number of partitions, since few but costly chunks would otherwise be merged into one.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    maps = parts.repartition(tasks, "text_key", "part").dropDuplicates(["text_key", "part"]).mapInArrow(map_chunks, schema)
    for _ in range(2):
        maps = maps.groupBy("text_key", F.floor(F.col("part") / NEIGHBOURS).alias("run")).applyInArrow(compose_run, schema)
    return maps.mapInArrow(close, "text_key string, n_tokens long")


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a window of ``TOKEN_LIMIT`` tokens."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = with_token_counts(read_corpus(spark, base_dir, "documents"), model)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
