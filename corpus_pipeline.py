"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each one works on all that the stage
before it kept; its result is written as Parquet under the session's
checkpoint folder and read again, so a lost executor never sets a later stage
back to the raw text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from matchlab.llm import containment, minmax_dedup, retrieval_packing, severity, stream_dedup
from matchlab.llm.corpus import read_corpus
from matchlab.session import scratch_path

NEAR_DUPLICATE_PERCENT, NEAR_DUPLICATE_WORDS = 80, 5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model, fitted on the labelled ones among them, doesn't call toxic."""
    model = severity.fit_severity(severity.labelled_texts(docs, read_corpus(spark, sf_dir, "labels")))
    return severity.without_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text, blanks aside."""
    return stream_dedup.without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near duplicates."""
    return minmax_dedup.without_near_duplicates(docs, NEAR_DUPLICATE_PERCENT, NEAR_DUPLICATE_WORDS)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return containment.without_items(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces in training windows, related documents together."""
    return retrieval_packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact deduplication", drop_copies),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed pieces."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
