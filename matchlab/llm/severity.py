"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

The model scores a text by one weighted sum over its words and word
beginnings and compares it with ordered thresholds, one between each pair of
neighbouring grades: P(grade <= k) = logistic(threshold_k - score). All
thresholds share the weights. The expected severity is the sum over k of
P(grade > k).

Features are counted over distinct words, so that a text's score is the sum of
its words' weights: scoring keeps one number per word and needs no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlab.llm.corpus import read_corpus
from matchlab.session import cut_lineage

# Bounds of the fit: labelled texts it learns from and features it keeps.
SAMPLE_ROWS = 20_000
FEATURES = 4096
LEAST_TEXTS = 3
LEAST_STRENGTH = 3.0  # log odds over their standard error; weaker features are as likely chance
BEGINNING = 5
# Of the toxic texts, the grade is 1, 2 or 3 by how many telling words they hold.
GRADE_FROM = (1, 3, 6)
KEPT_WORDS = 500_000


def words_of(text: str | None) -> set[str]:
    """The distinct lower-cased words of a text."""
    return set(re.findall(r"\w+", (text or "").lower()))


def features_of(word: str) -> tuple[str, ...]:
    """A word's features: itself and, if it is longer, its beginning marked with ``*``."""
    return (word, word[:BEGINNING] + "*") if len(word) > BEGINNING else (word,)


@dataclass(frozen=True)
class SeverityModel:
    """Shared feature weights and the ordered thresholds between grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def exceeds(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (rows) and threshold k (columns)."""
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds)[None, :] - score[:, None], -50, 50)))


def bounded_sample(examples: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """About ``rows`` of the labelled texts, chosen by a hash of their id; all of them if there are fewer."""
    total = examples.count()
    share = min(1.0, rows / max(total, 1))
    return examples.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))


def telling_features(examples: DataFrame, limit: int = FEATURES) -> dict[str, float]:
    """The features that tell toxic texts from others best, with their smoothed log odds.

    ``examples`` has text and a boolean ``toxic``. Features in fewer than
    ``LEAST_TEXTS`` texts of either kind, or below ``LEAST_STRENGTH``, are left out. Ties go by name.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {True: Counter(), False: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                seen[toxic].update({f for w in words_of(text) for f in features_of(w)})
        names = list(seen[True].keys() | seen[False].keys())
        yield pa.record_batch([pa.array(names, pa.string()), pa.array([seen[True][n] for n in names], pa.int64()),
                               pa.array([seen[False][n] for n in names], pa.int64())], ["feature", "in_toxic", "in_other"])

    sizes = examples.agg(F.count_if("toxic").alias("t"), F.count_if(~F.col("toxic")).alias("o")).first()
    if not sizes.t or not sizes.o:
        return {}
    counts = examples.select("text", "toxic").mapInArrow(count, "feature string, in_toxic long, in_other long")
    counts = counts.groupBy("feature").agg(F.sum("in_toxic").alias("a"), F.sum("in_other").alias("b"))
    odds = F.log((F.col("a") + 0.5) / (sizes.t + 1)) - F.log((F.col("b") + 0.5) / (sizes.o + 1))
    spread = F.sqrt(1 / (F.col("a") + 0.5) + 1 / (F.col("b") + 0.5))
    best = (counts.where(F.greatest("a", "b") >= LEAST_TEXTS).select("feature", odds.alias("odds"), F.abs(odds / spread).alias("strength"))
            .where(F.col("strength") >= LEAST_STRENGTH).orderBy(F.desc("strength"), "feature").limit(limit))
    return {r.feature: r.odds for r in best.collect()}


def fit_thresholds_and_weights(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray,
                               n_features: int, n_grades: int, steps: int = 400, ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights and thresholds by gradient steps with per-parameter scaling.

    The texts are sparse triples (row, column, value). Thresholds are the first
    one plus positive gaps, so they stay in order.
    """
    n = len(grades)
    params = np.concatenate([np.zeros(n_features), [1.0], np.zeros(n_grades - 2)])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        w, base, gaps = params[:n_features], params[n_features], np.exp(params[n_features + 1:])
        cuts = np.concatenate([[-np.inf], base + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(rows, values * w[columns], n)
        upper = 1 / (1 + np.exp(np.clip(score - cuts[grades + 1], -50, 50)))
        lower = 1 / (1 + np.exp(np.clip(score - cuts[grades], -50, 50)))
        inside = np.maximum(upper - lower, 1e-9)
        d_upper, d_lower = upper * (1 - upper) / inside, lower * (1 - lower) / inside
        by_cut = np.bincount(grades, d_upper, n_grades)[:-1] - np.bincount(grades, d_lower, n_grades)[1:]
        by_gap = np.cumsum(by_cut[::-1])[::-1]
        by_weight = np.bincount(columns, values * (d_lower - d_upper)[rows], n_features)
        grad = np.concatenate([by_weight / n - ridge * w, [by_gap[0] / n], by_gap[1:] * gaps / n])
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad ** 2
        params = params + 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-9)
    gaps = np.exp(params[n_features + 1:])
    return params[:n_features], params[n_features] + np.concatenate([[0.0], np.cumsum(gaps)])


def fit_severity(examples: DataFrame) -> SeverityModel:
    """Learn from rows of doc_id, text and ``toxic`` (0 or 1; rows without a label are left out).

    The labels say only whether a text is toxic, so the toxic ones are graded
    first, by the number of their words that occur at least five times as
    often in toxic texts. Without labels of both kinds the model expects
    severity 0 everywhere.
    """
    examples = bounded_sample(examples.where("toxic is not null").select("doc_id", "text", (F.col("toxic") > 0).alias("toxic")))
    odds = telling_features(examples)
    if not odds:
        return SeverityModel({}, tuple([50.0] * len(GRADE_FROM)))
    number = {f: i for i, f in enumerate(odds)}

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grades, columns, values = [], [], []
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = words_of(text)
                telling = sum(any(odds.get(f, 0) > np.log(5) for f in features_of(w)) for w in words)
                grades.append(max(1, sum(telling >= least for least in GRADE_FROM)) if toxic else 0)
                found = Counter(number[f] for w in words for f in features_of(w) if f in number)
                columns.append(list(found.keys()))
                values.append(list(found.values()))
            yield pa.record_batch([pa.array(grades, pa.int32()), pa.array(columns, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.int32()))],
                                  ["grade", "columns", "counts"])

    table = examples.mapInArrow(vectorise, "grade int, columns array<int>, counts array<int>").toArrow()
    sizes = np.array([len(c) for c in table["columns"]])
    rows = np.repeat(np.arange(len(sizes)), sizes)
    columns, values = (np.array(table[c].combine_chunks().flatten()) for c in ("columns", "counts"))
    weights, thresholds = fit_thresholds_and_weights(rows, columns, values, np.array(table["grade"]), len(number), len(GRADE_FROM) + 1)
    return SeverityModel({f: float(weights[i]) for f, i in number.items()}, tuple(map(float, thresholds)))


def with_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """``documents`` with ``expected_severity`` (0 to 3), the likeliest ``grade`` and ``toxic``.

    A text is toxic when a grade above 0 is likelier than not. A null or empty
    text has no features. Columns that already have these names are replaced.
    """
    added = ["expected_severity", "grade", "toxic"]
    documents = documents.drop(*added)
    schema = StructType([*documents.schema, *StructType().add("expected_severity", "double").add("grade", "integer").add("toxic", "boolean")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _WordWeights(model.weights)
        for batch in batches:
            above = model.exceeds(weights.scores(batch.column("text")))
            reached = np.hstack([np.ones((len(above), 1)), above])
            grade = np.argmax(reached - np.hstack([above, np.zeros((len(above), 1))]), axis=1)
            new = [pa.array(above.sum(axis=1)), pa.array(grade, pa.int32()), pa.array(above[:, 0] > 0.5)]
            yield pa.record_batch([*batch.columns, *new], [*batch.schema.names, *added])

    return documents.mapInArrow(score, schema)


def without_toxic(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """The rows of ``documents`` whose text isn't toxic; their columns stay as they are."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _WordWeights(model.weights)
        for batch in batches:
            yield batch.filter(pa.array(model.exceeds(weights.scores(batch.column("text")))[:, 0] <= 0.5, pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


class _WordWeights(dict):
    """Sum of the feature weights of each word, kept for the words met most recently."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Each text's sum of weights over its distinct words."""
        return np.array([sum(map(self.__getitem__, words_of(t.as_py()))) for t in texts], dtype=float)

    def __missing__(self, word: str) -> float:
        if len(self) > KEPT_WORDS:
            self.clear()
        self[word] = total = sum(self.weights.get(f, 0.0) for f in features_of(word))
        return total


def labelled_texts(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """doc_id, text and toxic of about ``rows`` labelled documents; of repeated labels the highest counts.

    The labels are sampled before they meet the documents, so only the sample's ids
    travel and only its texts are stored.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return cut_lineage(documents.select("doc_id", "text").join(F.broadcast(bounded_sample(labels, rows)), "doc_id"))


def document_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's expected severity, grade and verdict."""
    documents = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    model = fit_severity(labelled_texts(documents, read_corpus(spark, base_dir, "labels")))
    return with_severity(documents, model).drop("text")
