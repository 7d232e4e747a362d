"""Fitted preprocessing plus logistic and linear models as saveable ``pyspark.ml`` pipelines.

Preprocessing fills each feature's nulls with its training median and scales
it by the training mean and population standard deviation. The statistics are
computed once on the training rows and frozen into a ``SQLTransformer``, so
the fitted pipeline (preprocessing, assembler, model) is one ``PipelineModel``
that saves, loads and scores new rows without refitting.

The L2 logistic solves ``0.5 |w|^2 + C * sum_i s_i logloss_i`` (intercept not
penalised, ``s_i`` the row weights). Spark's objective is
``sum_i s_i logloss_i / sum_i s_i + regParam * 0.5 |w|^2``, the same optimum
with ``regParam = 1 / (C * sum_i s_i)``; ``standardization`` is off because
the features are already scaled as specified.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.base import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ITER = 2000
TOLERANCE = 1e-10
SCALED_SUFFIX = "__z"


@dataclass(frozen=True)
class Scaling:
    """Training statistics of one feature: fill value, mean and population sd (1 if 0)."""

    feature: str
    median: float
    mean: float
    sd: float


APPROX_ACCURACY = 1_000_000


def training_scaling(train: DataFrame, features: list[str], exact_median: bool = True) -> list[Scaling]:
    """Median, then mean and population sd of the median-filled values, per feature, in one pass each.

    The exact median keeps a count per distinct value, right for tables of
    matches or players; event-sized tables pass ``exact_median=False`` for a
    bounded-memory quantile sketch (rank error about 1e-6).
    """
    def median(c):
        return F.median(c) if exact_median else F.percentile_approx(c, 0.5, APPROX_ACCURACY)

    medians = train.agg(*[median(F.col(f).cast("double")).alias(f) for f in features]).first()
    filled = [F.coalesce(F.col(f).cast("double"), F.lit(medians[f] if medians[f] is not None else 0.0))
              for f in features]
    moments = train.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(filled)],
                        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(filled)]).first()
    out = []
    for i, f in enumerate(features):
        sd = moments[f"s{i}"]
        out.append(Scaling(f, medians[f] if medians[f] is not None else 0.0,
                           moments[f"m{i}"] or 0.0, sd if sd else 1.0))
    return out


def scaling_transformer(scalings: list[Scaling]) -> SQLTransformer:
    """A frozen fill-and-scale step adding ``<feature>__z`` columns."""
    exprs = [f"(COALESCE(CAST(`{s.feature}` AS DOUBLE), {s.median!r}) - {s.mean!r}) / {s.sd!r} "
             f"AS `{s.feature}{SCALED_SUFFIX}`" for s in scalings]
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def scaled_names(features: list[str]) -> list[str]:
    return [f"{f}{SCALED_SUFFIX}" for f in features]


def fit_logistic(train: DataFrame, features: list[str], label: str, c: float = 1.0,
                 weight: str | None = None, scale: bool = True, penalised: bool = True,
                 family: str = "binomial", max_iter: int = MAX_ITER,
                 unscaled: list[str] | None = None, exact_median: bool = True,
                 scalings: list[Scaling] | None = None, first: list[Transformer] | None = None) -> PipelineModel:
    """Fit [fill-and-scale,] assemble and L2 logistic (or unpenalised) on ``train``.

    ``unscaled`` columns (e.g. one-hot dummies) join the features as they are.
    ``scalings`` are used as given instead of being computed from ``train``, and
    the fitted steps ``first`` run before all others and are saved with them.
    """
    stages = list(first or [])
    cols = features
    if scale and features:
        stages.append(scaling_transformer(scalings or training_scaling(train, features, exact_median)))
        cols = scaled_names(features)
    cols = cols + list(unscaled or [])
    stages.append(VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep"))
    total_weight = (train.agg(F.sum(F.col(weight).cast("double"))).first()[0] if weight
                    else float(train.count()))
    lr = LogisticRegression(featuresCol="features", labelCol=label, family=family,
                            regParam=(1.0 / (c * total_weight)) if penalised else 0.0,
                            elasticNetParam=0.0, standardization=False, maxIter=max_iter, tol=TOLERANCE)
    if weight:
        lr.setWeightCol(weight)
    stages.append(lr)
    return Pipeline(stages=stages).fit(train)


def fit_linear(train: DataFrame, features: list[str], label: str, scale: bool = False) -> PipelineModel:
    """Ordinary least squares with intercept by the normal equations, [fill-and-scale first]."""
    stages = []
    cols = features
    if scale:
        stages.append(scaling_transformer(training_scaling(train, features)))
        cols = scaled_names(features)
    stages.append(VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep"))
    stages.append(LinearRegression(featuresCol="features", labelCol=label, regParam=0.0, solver="normal"))
    return Pipeline(stages=stages).fit(train)


def positive_probability(scored: DataFrame) -> Column:
    """Probability of the positive class from a scored frame's probability vector."""
    return vector_to_array(F.col("probability"))[1]


def last_stage(model: PipelineModel):
    return model.stages[-1]
