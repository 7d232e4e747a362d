"""Regression diagnostics from one aggregate pass: variance inflation factors.

The covariance matrix of the predictors is a p x p aggregate computed by Spark
in one pass over the rows; the per-feature regressions on the other features
then need only that matrix, solved on the driver (p is a handful of columns).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERFECT_FIT = 1e-10
# Severity bands of a variance inflation factor, as labelled in the reports.
VIF_BANDS = [(10.0, "Alta"), (5.0, "Moderada")]
INFINITE_BAND = "Critica"
LOW_BAND = "Aceptable"


def covariance_matrix(df: DataFrame, cols: list[str]) -> np.ndarray:
    """Population covariance of ``cols`` over ``df`` in one aggregate pass."""
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    row = df.agg(*[F.covar_pop(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(f"c{i}_{j}")
                   for i, j in pairs]).first()
    s = np.zeros((len(cols), len(cols)))
    for i, j in pairs:
        s[i, j] = s[j, i] = row[f"c{i}_{j}"] or 0.0
    return s


def vif_values(cov: np.ndarray) -> list[float]:
    """1 / (1 - R^2) of each column regressed with intercept on the others; inf for a perfect fit."""
    out = []
    p = cov.shape[0]
    for j in range(p):
        rest = [k for k in range(p) if k != j]
        sjj = cov[j, j]
        if sjj <= 0:
            out.append(math.inf)
            continue
        beta, *_ = np.linalg.lstsq(cov[np.ix_(rest, rest)], cov[rest, j], rcond=None)
        unexplained = (sjj - cov[j, rest] @ beta) / sjj
        out.append(math.inf if unexplained < PERFECT_FIT else float(1.0 / unexplained))
    return out


def vif_band(v: float) -> str:
    if math.isinf(v):
        return INFINITE_BAND
    for floor, label in VIF_BANDS:
        if v >= floor:
            return label
    return LOW_BAND


def vif_table(df: DataFrame, cols: list[str]) -> list[tuple[str, float, str]]:
    """(feature, vif, band) over rows with every column present."""
    complete = df.where(F.lit(True) if not cols else
                        F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))
    values = vif_values(covariance_matrix(complete, cols))
    return [(c, v, vif_band(v)) for c, v in zip(cols, values)]
