"""Secret scan over every version of every text, driven by a ledger of scanned blobs.

A text is addressed by the SHA-256 of its bytes. The ledger, a Parquet table
that only grows, holds one row per blob and rule version with the spans found.
A scan reads only texts whose blob is not yet in the ledger under the current
rules, once per blob however many paths carry it; the findings are then joined
back to every path.

Spans are found without leaving SQL expressions: the pieces between matches
and the matches themselves, laid end to end, give each match's position.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.llm.corpus import read_corpus
from matchlab.session import scratch_path

# kind: (pattern, group whose length counts, least length). Shorter matches are
# dropped, but still use up the text they cover.
RULES = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
LEDGER_SCHEMA = "blob string, rule_version string, spans array<struct<start:int,kind_order:int,end:int,kind:string>>"


def rule_version(rules: dict = RULES) -> str:
    """A short digest that changes whenever a rule does."""
    return hashlib.sha256(repr(sorted(rules.items())).encode()).hexdigest()[:16]


def _spans(df: DataFrame, kind: str, order: int, pattern: str, group: int, least: int) -> DataFrame:
    """Add column ``kind``: the spans of one rule in ``text``, in code points, end exclusive."""
    found, between = f"_{kind}_found", f"_{kind}_between"
    df = df.withColumn(found, F.regexp_extract_all("text", F.lit(pattern), 0))
    none = F.size(found) == 0
    df = df.withColumn(between, F.when(none, F.array()).otherwise(F.split("text", pattern, -1)))

    def step(acc: Column, i: Column) -> Column:
        start = acc["at"] + F.length(F.get(between, i))
        end = start + F.length(F.get(found, i))
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"), F.lit(kind).alias("kind"))
        counted = F.regexp_extract(F.get(found, i), pattern, group)
        kept = F.when(F.length(counted) >= least, F.array_append(acc["spans"], span)).otherwise(acc["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    empty = F.from_json(F.lit("[]"), "array<struct<start:int,kind_order:int,end:int,kind:string>>")
    walked = F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), F.struct(F.lit(0).alias("at"), empty.alias("spans")), step)
    return df.withColumn(kind, F.when(none, empty).otherwise(walked["spans"])).drop(found, between)


def find_secrets(texts: DataFrame, rules: dict = RULES) -> DataFrame:
    """Add ``spans`` to rows with a non-null ``text``: every rule's matches, by start, then in the rules' order."""
    for order, (kind, rule) in enumerate(rules.items()):
        texts = _spans(texts, kind, order, *rule)
    return texts.withColumn("spans", F.array_sort(F.concat(*rules))).drop(*rules)


def create_ledger(spark: SparkSession, path: str) -> str:
    """Write an empty ledger at ``path``, which must not exist yet."""
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(path)
    return path


def with_blobs(versions: DataFrame) -> DataFrame:
    """Add ``blob``, the text's content address; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return versions.withColumns({"text": text, "blob": F.sha2(text, 256)})


def scan_new_blobs(versions: DataFrame, ledger_path: str, rules: dict = RULES) -> None:
    """Scan each text of ``versions`` not yet in the ledger under these rules, and append what was found.

    A text without secrets gets a row without spans, so it isn't read again.
    Copies are reduced within each task before the shuffle, so a text that
    very many paths carry costs one row per task.
    """
    version = rule_version(rules)
    known = versions.sparkSession.read.parquet(ledger_path).where(F.col("rule_version") == version)
    unseen = with_blobs(versions).select("blob", "text").join(known, "blob", "left_anti").dropDuplicates(["blob"])
    (find_secrets(unseen, rules).select("blob", F.lit(version).alias("rule_version"), "spans")
     .write.mode("append").parquet(ledger_path))


def findings_by_path(versions: DataFrame, ledger_path: str, rules: dict = RULES) -> DataFrame:
    """``versions`` without ``text`` but with ``blob`` and the ledger's ``spans`` for it."""
    ledger = versions.sparkSession.read.parquet(ledger_path).where(F.col("rule_version") == rule_version(rules))
    return with_blobs(versions).drop("text").join(ledger.select("blob", "spans"), "blob", "left")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many secrets of each kind its text holds, their spans and the spans' digest."""
    documents = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    ledger = create_ledger(spark, scratch_path(spark, "secret-ledger"))
    scan_new_blobs(documents, ledger)
    found = findings_by_path(documents, ledger)
    spans = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count_of(kind) for kind in RULES]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"), "blob")
