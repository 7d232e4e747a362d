"""Models against brute-force references: numpy Newton fits, exact selection, exact splits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlab.operators.ordering import exact_percentiles, kth_smallest, kth_smallest_values
from matchlab.plans import models


def newton_logistic(X, y, c=1.0, w=None, penalised=True, iters=100):
    """Minimise 0.5|b|^2 + c * sum w_i logloss_i (intercept unpenalised) by Newton's method."""
    n, p = X.shape
    w = np.ones(n) if w is None else w
    A = np.hstack([X, np.ones((n, 1))])
    beta = np.zeros(p + 1)
    reg = np.eye(p + 1) / c if penalised else np.zeros((p + 1, p + 1))
    reg[-1, -1] = 0.0
    for _ in range(iters):
        mu = 1 / (1 + np.exp(-A @ beta))
        grad = A.T @ (w * (mu - y)) + reg @ beta
        hess = A.T @ (A * (w * mu * (1 - mu))[:, None]) + reg
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_kth_smallest_narrows_buckets(spark):
    # Made-up ids with repeats and a wide range, so the search has to narrow several times.
    values = [(v,) for v in [5, 5, 9, 1, 10 ** 12, 3, 7, 7, 7, 2 ** 40, 11, -4]]
    df = spark.createDataFrame(values, "v BIGINT")
    ordered = sorted(v for (v,) in values)
    for k in range(len(ordered)):
        assert kth_smallest(df, "v", k, readable=2) == ordered[k]


def test_kth_smallest_values_narrow_all_targets_together(spark):
    # Made-up doubles: repeats, a null, a far outlier and values closer than a bucket.
    values = [0.5, 0.5, 2.25, -3.0, 1e9, 0.1, 0.1000001, 7.0, 7.0, 7.0, None, 42.0, 1e-9, 3.5]
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE")
    ordered = sorted(v for v in values if v is not None)
    found = kth_smallest_values(df, "v", list(range(len(ordered))), readable=2, buckets=4)
    assert [found[k] for k in range(len(ordered))] == ordered


def test_exact_percentiles_equal_spark_percentile(spark, root):
    events = spark.read.parquet(f"{root}/sf0.01/match_events.parquet").where(F.col("x").isNotNull())
    levels = [i / 10 for i in range(11)]
    expected = events.agg(F.percentile("x", levels).alias("e")).first()["e"]
    got = exact_percentiles(events, "x", levels, readable=500)
    assert got == pytest.approx(expected, rel=1e-12, abs=1e-12)
    assert exact_percentiles(events.where(F.lit(False)), "x", levels) is None


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_xg_model_matches_newton_fit(spark, root, dataset):
    base = f"{root}/{dataset}"
    shots = models.split_shots(spark, base)
    train = shots.where(F.col("split") == "train").toPandas()
    X = train[models.XG_FEATURES].astype(float).to_numpy()
    X = (X - X.mean(axis=0)) / np.where(X.std(axis=0) == 0, 1.0, X.std(axis=0))
    beta = newton_logistic(X, train["is_goal"].to_numpy().astype(float))
    got = {t: c for t, c, _ in models.coefficient_table(models.fit_xg(shots.where(F.col("split") == "train")),
                                                        models.XG_FEATURES)}
    expected = dict(zip(models.XG_FEATURES + ["intercept"], beta))
    for term, value in expected.items():
        assert abs(got[term] - value) < 1e-4, (term, got[term], value)
    test = models.xg_model_training(spark, base).toPandas()
    assert len(test) == shots.where(F.col("split") == "test").count()
    assert ((test["xg"] >= 0.5).astype(int) == test["predicted"]).all()


def _current_matches(root, dataset):
    from tests.conftest import duck_for
    return duck_for(f"{root}/{dataset}").execute(
        "SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1").df()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_vif_matches_per_column_regressions(spark, root, dataset):
    m = _current_matches(root, dataset).dropna(subset=models.VIF_COLUMNS)
    X = m[models.VIF_COLUMNS].astype(float).to_numpy()
    got = {r["feature"]: r["vif"] for r in models.vif(spark, f"{root}/{dataset}").collect()}
    for j, col in enumerate(models.VIF_COLUMNS):
        others = np.hstack([np.delete(X, j, axis=1), np.ones((len(X), 1))])
        beta, *_ = np.linalg.lstsq(others, X[:, j], rcond=None)
        resid = X[:, j] - others @ beta
        unexplained = (resid @ resid) / ((X[:, j] - X[:, j].mean()) @ (X[:, j] - X[:, j].mean()))
        expected = np.inf if unexplained < 1e-10 else 1 / unexplained
        assert got[col] == pytest.approx(expected, rel=1e-6), col


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_home_goals_model_matches_least_squares(spark, root, dataset):
    cols = models.HOME_GOALS_FEATURES
    m = _current_matches(root, dataset).dropna(subset=cols + ["fthg"])
    A = np.hstack([np.ones((len(m), 1)), m[cols].astype(float).to_numpy()])
    y = m["fthg"].astype(float).to_numpy()
    beta, *_ = np.linalg.lstsq(A, y, rcond=None)
    resid = y - A @ beta
    got = {r["term"]: r["coefficient"] for r in models.home_goals_model(spark, f"{root}/{dataset}").collect()}
    for term, value in zip(["intercept"] + cols, beta):
        assert got[term] == pytest.approx(value, rel=1e-6, abs=1e-8), term
    assert got["rmse"] == pytest.approx(np.sqrt(resid @ resid / len(y)), rel=1e-6)
    assert got["r2"] == pytest.approx(1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())), rel=1e-6)


def test_logit_inference_matches_unpenalised_newton(spark, root):
    base = f"{root}/sf0.01"
    train = models.full_shot_features(spark, base).where(F.col("split") == "train").toPandas()
    X = train[models.FULL_SHOT_FEATURES].astype(float).to_numpy()
    y = train["is_goal"].astype(float).to_numpy()
    beta = newton_logistic(X, y, penalised=False)
    got = {r["term"]: r for r in models.logit_inference(spark, base).collect()}
    for term, value in zip(models.FULL_SHOT_FEATURES + ["intercept"], beta):
        assert got[term]["coefficient"] == pytest.approx(value, rel=1e-4, abs=1e-6), term
    A = np.hstack([X, np.ones((len(X), 1))])
    mu = 1 / (1 + np.exp(-A @ beta))
    ll = np.sum(y * np.log(mu) + (1 - y) * np.log(1 - mu))
    assert got["intercept"]["log_likelihood"] == pytest.approx(ll, rel=1e-6)
    se = np.sqrt(np.diag(np.linalg.inv(A.T @ (A * (mu * (1 - mu))[:, None]))))
    for term, value in zip(models.FULL_SHOT_FEATURES + ["intercept"], se):
        assert got[term]["std_error"] == pytest.approx(value, rel=1e-3), term
