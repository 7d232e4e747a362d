"""Lexical retrieval packing: fill training windows with related documents.

Documents are tokenized once. Whole windows are cut off the front of long ones
and stand alone; what is left of every document goes into shards of lexically
close documents. Each shard has a BM25 inverted index. A seed document asks it
for unused neighbours, which fill the seed's window best first; the last one is
cut where the window ends, and its rest stays in the shard. The unfinished
window of one shard moves on to the next, so each task pads one window.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from matchlab.llm.corpus import read_corpus
from matchlab.session import scratch_path

WINDOW = 4096
DOCUMENT_END = 2
SHARD = 1024  # documents that share one index
K1, B = 1.2, 0.75
KEPT_WORDS, KEPT_LENGTH = 400_000, 100  # longer words are rarely met again
PIECE = "doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


# What the tokenizer never joins with its surroundings, in texts of Latin letters
# and ASCII: endings after an apostrophe, runs of letters, digits and runs of other
# characters. A stretch between spaces or line feeds with any other character stays whole.
LETTER = "a-zA-ZÀ-ÖØ-öø-įı-ɏ"
WITH_OTHER = re.compile(f"[^\\x00-\\x7f{LETTER}]")
UNITS = re.compile(f"[{LETTER}]+|[0-9]|'(?:[sStTmMdD]|[rR][eE]|[vV][eE]|[lL][lL])|[^\\s0-9{LETTER}]+", re.ASCII)
LETTERS = re.compile(f"[{LETTER}]+")


class WordTokens(dict):
    """Token ids, as bytes, of stretches between blanks and of their units, kept for those met most recently.

    Blanks yield no token, so a text's ids are those of its stretches in order.
    A text that holds one of the tokenizer's special strings is tokenized whole.
    """

    def __init__(self, tokenizer_path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # How the tokenizer's model spells letters beyond ASCII.
        letters = "".join(LETTERS.findall("".join(map(chr, range(0x250))))).lower()
        self.spelling = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters if c.isalpha() and not c.isascii()}
        self.before: dict[str, bytes] = {}  # what was kept until the last time that it got too much

    def __missing__(self, stretch: str) -> bytes:
        found = self.before.get(stretch)
        found = self.looked_up(stretch) if found is None else found
        if len(stretch) <= KEPT_LENGTH:
            self[stretch] = found
        return found

    def looked_up(self, stretch: str) -> bytes:
        """The ids of a stretch or unit that isn't kept yet."""
        if LETTERS.fullmatch(stretch):  # normalizing only lowers these
            spelled = stretch.lower() if stretch.isascii() else stretch.lower().translate(self.spelling)
            return array("I", [token.id for token in self.tokenizer.model.tokenize(spelled)]).tobytes()
        if WITH_OTHER.search(stretch) or (units := UNITS.findall(stretch)) == [stretch]:
            return self.encoded(stretch)
        return b"".join(map(self.__getitem__, units))

    def encoded(self, text: str) -> bytes:
        """The ids that the whole tokenizer gives for ``text``."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def ids(self, text: str) -> np.ndarray:
        """All token ids of ``text`` and the document end."""
        if len(self) > KEPT_WORDS:
            self.before = self.copy()
            self.clear()
        if any(s in text for s in self.special):
            parts = [self.encoded(text)]
        else:
            parts = map(self.__getitem__, text.replace("\n", " ").split(" "))
        return np.frombuffer(b"".join([*parts, DOCUMENT_END.to_bytes(4, "little")]), "<u4")


@lru_cache(maxsize=1)
def word_tokens(tokenizer_path: str) -> WordTokens:
    """The words that this Python process has met; tasks that follow each other in it share them."""
    return WordTokens(tokenizer_path)


def tokenized(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Whole windows (with sequence_id and ids_crc32) and remainders (with ids and place) of every document.

    ``place`` orders remainders so that documents with rare tokens in common
    come close to each other. A null text counts as empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = words.ids(text.as_py() or "")
                whole = len(ids) - len(ids) % WINDOW
                for start in range(0, whole, WINDOW):
                    rows.append((doc_id, start, WINDOW, zlib.crc32(ids[start:start + WINDOW].tobytes()), len(ids), sequence, 0, None, None))
                    sequence += 2
                if whole < len(ids):
                    rest = ids[whole:]
                    hashed = rest * np.uint32(2654435769)
                    place = (int(hashed.min()) >> 8 << 32) | int((hashed ^ np.uint32(0x5BD1E995)).min())
                    rows.append((doc_id, whole, len(rest), None, len(ids), None, None, compact(rest), place))
            columns = list(zip(*rows)) or [()] * 9
            kinds = [batch.column("doc_id").type, *[pa.int64()] * 6, pa.binary(), pa.int64()]
            yield pa.record_batch([pa.array([v.as_py() for v in columns[0]], kinds[0]), *[pa.array(c, t) for c, t in zip(columns[1:], kinds[1:])]],
                                  ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids", "place"])

    schema = PIECE.format(id=documents.schema["doc_id"].dataType.simpleString()) + ", ids binary, place long"
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def compact(ids: np.ndarray) -> bytes:
    """Ids as two bytes each where they all fit, else as four; an odd marker byte at the end tells which."""
    small = len(ids) == 0 or int(ids.max()) < 1 << 16
    return ids.astype("<u2" if small else "<u4").tobytes() + (b"\x02" if small else b"\x04")


def expand(data: bytes) -> np.ndarray:
    """The ids that ``compact`` wrote."""
    return np.frombuffer(data, "<u2" if data[-1] == 2 else "<u4", (len(data) - 1) // data[-1]).astype("<u4")


class Remainder:
    """A stretch of a document that is still to be packed."""

    __slots__ = ("doc_id", "start", "ids", "doc_tokens")

    def __init__(self, doc_id, start: int, ids: np.ndarray, doc_tokens: int):
        self.doc_id, self.start, self.ids, self.doc_tokens = doc_id, start, ids, doc_tokens

    def split(self, at: int) -> tuple[Remainder, Remainder]:
        """The first ``at`` tokens and the rest."""
        return Remainder(self.doc_id, self.start, self.ids[:at], self.doc_tokens), Remainder(self.doc_id, self.start + at, self.ids[at:], self.doc_tokens)


class ShardIndex:
    """BM25 inverted index over the token ids of one shard."""

    def __init__(self, shard: list[Remainder]):
        sizes = np.array([len(r.ids) for r in shard])
        pairs = np.concatenate([r.ids for r in shard]).astype(np.int64) << 20 | np.repeat(np.arange(len(shard)), sizes)
        pairs, times = np.unique(pairs, return_counts=True)
        terms, self.documents = pairs >> 20, pairs & (1 << 20) - 1
        self.terms, self.first, found_in = np.unique(terms, return_index=True, return_counts=True)
        self.idf = np.log(1 + (len(shard) - found_in + 0.5) / (found_in + 0.5))
        self.last = self.first + found_in
        norm = K1 * (1 - B + B * sizes[self.documents] / sizes.mean())
        self.weights = np.repeat(self.idf, found_in) * times * (K1 + 1) / (times + norm)
        self.size = len(shard)

    def scores(self, seed: Remainder) -> np.ndarray:
        """Each document's BM25 score for all of the seed's distinct tokens."""
        terms = np.searchsorted(self.terms, np.unique(seed.ids))
        found = [slice(first, last) for first, last in zip(self.first[terms].tolist(), self.last[terms].tolist())]
        return np.bincount(np.concatenate([self.documents[f] for f in found]), np.concatenate([self.weights[f] for f in found]), self.size)


def fill_windows(shard: list[Remainder], window: int = WINDOW) -> tuple[list[list[Remainder]], list[Remainder]]:
    """Full windows from one shard, and the pieces of the window that stayed unfinished."""
    index, pending = ShardIndex(shard), list(shard)
    sizes = np.array([len(r.ids) for r in shard])
    windows = []
    for seed in np.argsort(-sizes, kind="stable"):
        while sizes[seed]:
            order = np.argsort(-index.scores(pending[seed]), kind="stable")
            filled, room = [pending[seed]], window - sizes[seed]
            sizes[seed] = 0
            while room:
                order = order[sizes[order] > 0]
                if not len(order):
                    return windows, filled
                fits = np.flatnonzero(sizes[order] <= room)
                best = order[fits[0]] if len(fits) else order[0]
                taken, pending[best] = pending[best].split(min(room, sizes[best]))
                sizes[best] -= len(taken.ids)
                room -= len(taken.ids)
                filled.append(taken)
            windows.append(filled)
    return windows, []


def pack(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pieces of all documents in windows of ``WINDOW`` tokens.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and
    offset; every token of every document, its end included, lies in exactly
    one piece. The tokens are written to the checkpoint folder once, so a lost
    executor repeats no tokenizing.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "packing")
    tokenized(documents, tokenizer_path).write.parquet(path)
    staged = spark.read.parquet(path)
    kind = staged.schema["doc_id"].dataType.simpleString()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = (TaskContext.get().partitionId() << 33) + 1
        shard: list[Remainder] = []

        def rows(windows: list[list[Remainder]], id_type: pa.DataType) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for pieces in windows:
                offset = 0
                for p in pieces:
                    out.append((p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids.tobytes()), p.doc_tokens, sequence, offset))
                    offset += len(p.ids)
                sequence += 2
            columns = list(zip(*out)) or [()] * 7
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, [id_type, *[pa.int64()] * 6])],
                                   ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, start, ids, total in zip(*[batch.column(c) for c in ("doc_id", "start", "ids", "doc_tokens")]):
                shard.append(Remainder(doc_id.as_py(), start.as_py(), expand(ids.as_py()), total.as_py()))
                if len(shard) >= SHARD:
                    windows, shard = fill_windows(shard)
                    yield rows(windows, id_type)
        if shard:
            windows, rest = fill_windows(shard)
            yield rows([*windows, rest] if rest else windows, id_type)

    remainders = staged.where("ids is not null").select("doc_id", "start", "ids", "doc_tokens", "place")
    order = ["place", "doc_id", "start"]
    packed = remainders.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(fill, PIECE.format(id=kind))
    return staged.where("ids is null").select(packed.columns).union(packed)


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in sequences of related documents."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_corpus(spark, base_dir, "documents"), tokenizer)
